"""Column expressions: codes and areas, dates and weeks, packed JSON counts, polygons."""
