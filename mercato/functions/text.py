"""Text normalisation: Unicode-aware trimming and letter-run title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: ASCII blanks, tabs, line breaks,
# no-break space, em space and the other Unicode separators.
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"
# Alternating runs of letters and of non-letters.
_RUNS = r"(\p{L}+|[^\p{L}]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing white space of any Unicode kind; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def title_case_letter_runs(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Digits, apostrophes, hyphens and spaces end a run, so ``d'oeste`` becomes
    ``D'Oeste`` and ``3a rua`` becomes ``3A Rua``. Built from
    ``regexp_extract_all`` and ``transform``, so it runs in the JVM.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda w: F.when(w.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
        .otherwise(w),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))
