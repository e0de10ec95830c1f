"""The license signatures: label | keyword | expression, strongest first."""

RULES = r"""
gpl-3.0 | gnu | gnu general public license as published by the free software foundation either version 3 of the license
gpl-2.0 | gnu | gnu general public license as published by the free software foundation either version 2 of the license
gpl-2.0 | gnu | gnu general public license version 2 as published by the free software foundation
gpl-3.0 | gnu | gnu general public license version 3 as published by the free software foundation
lgpl-3.0 | gnu | gnu lesser general public license as published by the free software foundation either version 3 of the license
lgpl-2.1 | gnu | gnu lesser general public license as published by the free software foundation either version 2 1 of the license
lgpl-2.0 | gnu | gnu library general public license as published by the free software foundation either version 2 of the license
agpl-3.0 | gnu | gnu affero general public license as published by the free software foundation either version 3 of the license
apache-2.0 | apache | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | apache | licensed to the apache software foundation asf under one or more contributor license agreements
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | merchantability | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
x11 | permission | except as contained in this notice the name of (?:\S+ ){1,6}shall not be used in advertising
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
ntp | permission | permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that
bsd-3-clause | endorse | neither the name of (?:\S+ ){1,9}nor the names of its contributors may be used to endorse or promote products
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-2-clause | redistributions | redistributions in binary form must reproduce the above copyright notice this list of conditions
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
boost-1.0 | permission | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | want to | you just do what the \S+ you want to
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0 | mozilla | the contents of this file are subject to the mozilla public license version 1 0
cddl-1.0 | common development | subject to the terms of the common development and distribution license
epl-2.0 | eclipse | made available under the terms of the eclipse public license (?:v|version) ?2 0
epl-1.0 | eclipse | made available under the terms of the eclipse public license (?:v|version) ?1 0
ofl-1.1 | sil | this font software is licensed under the sil open font license version 1 1
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: license)?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: license)?
cc-by-nc | creative commons | creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: license)?
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: license)?
cc-by-sa | creative commons | creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: license)?
cc-by | creative commons | creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?(?: license)?
cc0 | creative commons | creative commons (?:zero|0|cc0)(?: 1 0)?(?: universal)?
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc-by-nc-nd | cc by | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc by | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc by | cc by nc(?: [1-4] [05])?
cc-by-nd | cc by | cc by nd(?: [1-4] [05])?
cc-by-sa | cc by | cc by sa(?: [1-4] [05])?
cc-by | cc by | cc by(?: [1-4] [05])?
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-nd | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by-sa | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by | creativecommons | creativecommons org licenses by [1-4] [05]
cc0 | creativecommons | creativecommons org publicdomain zero 1 0
agpl-3.0 | affero | gnu affero general public license (?:v|version) ?3(?: 0)?(?: or later| only)?
agpl-1.0 | affero | affero general public license (?:v|version) ?1(?: 0)?
agpl | affero | (?:gnu )?affero (?:general public license|gpl)
lgpl-3.0 | lesser | gnu lesser general public license (?:v|version) ?3(?: 0)?(?: or later| only)?
lgpl-2.1 | lesser | gnu lesser general public license (?:v|version) ?2 1(?: or later| only)?
lgpl | lesser | (?:gnu )?lesser (?:general public license|gpl)
lgpl-2.0 | library general | gnu library general public license(?: (?:v|version) ?2(?: 0)?)?
gfdl-1.3 | documentation license | gnu free documentation license (?:v|version) ?1 3
gfdl-1.2 | documentation license | gnu free documentation license (?:v|version) ?1 2
gfdl-1.1 | documentation license | gnu free documentation license (?:v|version) ?1 1
gfdl | documentation license | (?:gnu )?free documentation license
gpl-3.0 | general public | gnu general public license (?:v|version) ?3(?: 0)?(?: or (?:any )?later(?: version)?| only)?
gpl-2.0 | general public | gnu general public license (?:v|version) ?2(?: 0)?(?: or (?:any )?later(?: version)?| only)?
gpl-1.0 | general public | gnu general public license (?:v|version) ?1(?: 0)?(?: or (?:any )?later(?: version)?| only)?
gpl | general public | (?:the )?gnu general public licen[cs]e
gpl-3.0 | gpl | gpl ?v?3(?: 0)?(?: or later| only)?
gpl-2.0 | gpl | gpl ?v?2(?: 0)?(?: or later| only)?
lgpl-3.0 | lgpl | lgpl ?v?3(?: 0)?(?: or later| only)?
lgpl-2.1 | lgpl | lgpl ?v?2 1(?: or later| only)?
agpl-3.0 | agpl | agpl ?v?3(?: 0)?(?: or later| only)?
lgpl | lgpl | (?:gnu|under the) lgpl
agpl | agpl | (?:gnu|under the) agpl
gpl | gpl | (?:gnu|under the) gpl
apache-2.0 | apache | apache (?:software )?license (?:v|version) ?2(?: 0)?
apache-1.1 | apache | apache (?:software )?license (?:v|version) ?1 1
apache-1.0 | apache | apache (?:software )?license (?:v|version) ?1 0
apache-2.0 | apache | apache 2 0(?: licen[cs]ed?)?
apache-2.0 | apache | apache org licenses license 2 0
apache | apache | apache (?:software )?licen[cs]e
mit-0 | mit | mit no attribution(?: license)?
mit | mit | (?:the )?mit (?:open source )?licen[cs]ed?
mit | mit | (?:licensed|released|distributed|available) under (?:the )?mit
mit | expat | expat licen[cs]e
x11 | x11 | x11 licen[cs]e
bsd-0-clause | clause | (?:zero|0) clause bsd(?: license)?
bsd-2-clause | clause | (?:two|2) clause bsd(?: license)?
bsd-3-clause | clause | (?:three|3) clause bsd(?: license)?
bsd-4-clause | clause | (?:four|4) clause bsd(?: license)?
bsd-2-clause | clause | bsd (?:two|2) clause(?: license)?
bsd-3-clause | clause | bsd (?:three|3) clause(?: license)?
bsd-4-clause | clause | bsd (?:four|4) clause(?: license)?
bsd-2-clause | simplified | simplified bsd licen[cs]e
bsd-2-clause | freebsd | freebsd (?:documentation )?licen[cs]e
bsd-3-clause | new bsd | new bsd licen[cs]e
bsd-3-clause | revised | (?:revised|modified) bsd licen[cs]e
bsd-4-clause | original bsd | original bsd licen[cs]e
bsd | bsd | bsd (?:style )?licen[cs]ed?
isc | isc | isc licen[cs]ed?
mpl-2.0 | mpl | mpl ?v?2 0
mpl-1.1 | mpl | mpl ?v?1 1
mpl-2.0 | mozilla | mozilla public license (?:v|version) ?2(?: 0)?
mpl | mozilla | mozilla public licen[cs]e
netscape | netscape | netscape public licen[cs]e
epl-2.0 | epl | epl ?v?2 0
epl-1.0 | epl | epl ?v?1 0
epl | eclipse | eclipse public licen[cs]e
edl-1.0 | eclipse | eclipse distribution licen[cs]e
cpl-1.0 | common public | common public license(?: (?:v|version) ?1 0)?
cpal-1.0 | common public | common public attribution license(?: version 1 0)?
ipl-1.0 | ibm public | ibm public licen[cs]e
cddl | cddl | cddl(?: ?v?1 [01])?(?: license)?
cddl | common development | common development and distribution licen[cs]e
eupl-1.2 | european union | european union public licen[cs]e (?:v|version) ?1 2
eupl-1.1 | european union | european union public licen[cs]e (?:v|version) ?1 1
eupl | european union | european union public licen[cs]e
cecill-b | cecill | cecill b(?: license)?
cecill-c | cecill | cecill c(?: license)?
cecill | cecill | cecill(?: (?:v|version) ?2(?: [01])?)?(?: license)?
osl-3.0 | open software | open software license (?:v|version) ?3 0
osl | open software | open software licen[cs]e
afl-3.0 | academic free | academic free license (?:v|version) ?3 0
afl | academic free | academic free licen[cs]e
artistic-2.0 | artistic | artistic license (?:v|version)? ?2(?: 0)?
artistic-1.0 | artistic | artistic license (?:v|version)? ?1(?: 0)?
artistic | artistic | (?:the )?(?:clarified )?artistic licen[cs]e
perl | same terms | same terms as (?:the )?perl(?: 5)?(?: programming language)?(?: itself| system)?
psf-2.0 | python software | python software foundation licen[cs]e(?: version 2)?
python-2.0 | python license | python license(?: 2 0)?
ruby | ruby | ruby licen[cs]e
php-3.01 | php | php license (?:v|version) ?3 01
php | php | php licen[cs]e
zpl-2.1 | zope | zope public license (?:v|version) ?2 1
zpl | zope | zope public licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]ed?
libpng | libpng | (?:png reference library|libpng) licen[cs]e
libtiff | libtiff | libtiff licen[cs]e
ijg | independent jpeg | this software is based in part on the work of the independent jpeg group
openssl | openssl | openssl (?:toolkit )?licen[cs]e
openssl | openssl | this product includes software developed by the openssl project
ssleay | ssleay | (?:original )?ssleay licen[cs]e
curl | curl | curl licen[cs]e
boost-1.0 | boost | boost software license(?: (?:v|version) ?1 0)?
beerware | beer | (?:the )?beer ?ware licen[cs]e
wtfpl | wtfpl | wtfpl(?: (?:v|version) ?2)?
unlicense | unlicense | (?:the )?unlicense
ofl-1.1 | open font | (?:sil )?open font license(?: (?:v|version) ?1 [01])?
ofl-1.1 | ofl | ofl 1 1
ubuntu-font | ubuntu font | ubuntu font licen[cs]e
bitstream-vera | bitstream | bitstream vera (?:fonts )?(?:copyright|licen[cs]e)
lppl-1.3 | latex project | latex project public license (?:v|version)? ?1 3[abc]?
lppl | latex project | latex project public licen[cs]e
odbl-1.0 | open database | (?:odc )?open database licen[cs]e(?: v?1 0)?
odbl-1.0 | odbl | odbl(?: 1 0)?
odc-by-1.0 | open data commons | open data commons attribution licen[cs]e
pddl-1.0 | open data commons | open data commons public domain dedication(?: and)? licen[cs]e
ogl-3.0 | open government | open government licen[cs]e v?(?:ersion )?3(?: 0)?
ogl-2.0 | open government | open government licen[cs]e v?(?:ersion )?2(?: 0)?
ogl | open government | open government licen[cs]e
etalab | etalab | (?:licence ouverte etalab|etalab open licen[cs]e)
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland namensnennung(?: version)? 2 0
dl-de-zero-2.0 | datenlizenz | datenlizenz deutschland zero(?: version)? 2 0
cdla-permissive | community data | community data license agreement permissive(?: (?:v|version)? ?[12] 0)?
cdla-sharing | community data | community data license agreement sharing(?: (?:v|version)? ?1 0)?
ms-pl | microsoft public | microsoft public licen[cs]e(?: ms pl)?
ms-rl | microsoft reciprocal | microsoft reciprocal licen[cs]e(?: ms rl)?
apsl-2.0 | apple public | apple public source license(?: (?:v|version)? ?2 0)?
intel | intel open | intel open source licen[cs]e
sleepycat | sleepycat | sleepycat (?:public )?licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
sqlite-blessing | blessing | may you do good and not evil may you find forgiveness
ncsa | ncsa | (?:university of illinois )?(?:ncsa )?open source licen[cs]e ncsa
ncsa | illinois | university of illinois ncsa open source licen[cs]e
upl-1.0 | universal permissive | universal permissive licen[cs]e(?: (?:v|version)? ?1 0)?
bsl-1.1 | business source | business source licen[cs]e(?: 1 1)?
sspl-1.0 | server side | server side public licen[cs]e(?: (?:v|version)? ?1)?
elastic-2.0 | elastic | elastic licen[cs]e(?: 2 0| v2)?
commons-clause | commons clause | commons clause(?: license condition)?(?: v?1 0)?
polyform | polyform | polyform (?:noncommercial|small business|shield|strict|perimeter) licen[cs]e
bigscience-openrail | openrail | (?:bigscience |creativeml )?open ?rail(?: [msd])*(?: license)?
parity | parity | parity public licen[cs]e
hippocratic | hippocratic | hippocratic licen[cs]e
json | json | the software shall be used for good not evil
json | json license | json licen[cs]e
w3c | w3c | w3c software (?:notice and|and document) licen[cs]e
unicode | unicode | unicode (?:inc )?licen[cs]e agreement
icu | icu | icu licen[cs]e
hpnd | historical permission | historical permission notice and disclaimer
naumen | naumen | naumen public licen[cs]e
qpl-1.0 | q public | q public licen[cs]e
sgi-b-2.0 | sgi | sgi free software licen[cs]e b
spl-1.0 | sun public | sun public licen[cs]e
sissl | sun industry | sun industry standards source licen[cs]e
vim | vim | vim licen[cs]e
watcom | watcom | sybase open watcom public licen[cs]e
wxwindows | wxwindows | wxwindows (?:library )?licen[cs]e
mulan-psl | mulan | mulan permissive software licen[cs]e
blueoak-1.0 | blue oak | blue oak model licen[cs]e(?: 1 0 0)?
catosl | computer associates | computer associates trusted open source licen[cs]e
nasa-1.3 | nasa open | nasa open source agreement
rpl-1.5 | reciprocal public | reciprocal public licen[cs]e
tmate | tmate | tmate open source licen[cs]e
spdx | spdx | spdx license identifier \S+(?: \S+){0,3}
public-domain | public domain | (?:released|dedicated|placed|is) (?:in ?to|in|to) the public domain
public-domain | public domain | public domain dedication
proprietary | all rights | all rights reserved
proprietary | proprietary | proprietary and confidential
proprietary | unauthorized | unauthorized copying of this (?:file|document|software)
copyright-notice | copyright | copyright (?:c )?(?:19|20)\d\d(?: (?:19|20)\d\d)*
other-license | licensed under | licensed under the (?:\S+ ){1,5}licen[cs]e
other-license | terms of | under the terms of the (?:\S+ ){1,5}licen[cs]e
"""
