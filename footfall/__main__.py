"""``python -m footfall``: see ``footfall.cli``."""

from footfall.cli import main

main()
