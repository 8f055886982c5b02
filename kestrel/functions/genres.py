"""Genre flags of the film catalog and the names the reports give them."""

from __future__ import annotations

# The nineteen genre flags of the catalog, in file order, and their report names.
GENRE_NAMES = [
    "UNKNOWN", "ACTION", "ADVENTURE", "ANIMATION", "CHILDREN", "COMEDY", "CRIME",
    "DOCUMENTARY", "DRAMA", "FANTASY", "FILM_NOIR", "HORROR", "MUSICAL", "MYSTERY",
    "ROMANCE", "SCI_FI", "THRILLER", "WAR", "WESTERN",
]

FLAG_COLUMNS = ["genre_" + name.lower() for name in GENRE_NAMES]
