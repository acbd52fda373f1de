"""Text normalisation used on city names and category slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as letters for title casing: upper-, lower- and
# title-case letters, plus the ordinal indicators ª and º, which behave as
# lower-case letters.
_LETTER = r"\p{Lu}\p{Ll}\p{Lt}ªº"
# A text splits into alternating maximal runs of letters and of other characters.
_RUNS = rf"[{_LETTER}]+|[^{_LETTER}]+"


def title_case(col: Column | str) -> Column:
    """Capitalise every maximal run of letters; leave other characters alone.

    The first letter of each run becomes upper case and the rest lower case, so
    ``santa bárbara d'oeste`` gives ``Santa Bárbara D'Oeste``, ``mogi-guaçu``
    gives ``Mogi-Guaçu`` and ``4o centenario`` gives ``4O Centenario``.  This
    differs from ``initcap``, which only starts words after white space.  Runs of
    non-letters have no cased characters, so upper- and lower-casing leaves them
    unchanged.  Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 0)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, F.lit(2), F.length(r)))))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def slugify(col: Column | str) -> Column:
    """Lower-case and turn every space into ``_``; nothing is trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), " ", "_")
