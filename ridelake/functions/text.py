"""Place-name folds.

The project compares place names under three folds, and they disagree on
purpose-relevant inputs (``ENTRE RÍOS`` keeps its capital accent under the SQL
fold).  Two are pure JVM expressions and run inside whole-stage codegen.  The
Unicode fold needs NFKD decomposition, which Spark lacks, so it runs in an
Arrow-batched pandas UDF over *distinct* names only and reaches the fact table
through a broadcast map (see :func:`ridelake.operators.names.with_folds`).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Spanish letters with diacritics and their plain forms, as the
# Python-side Spanish fold maps them.
SPANISH_ACCENTED = "áéíóúüñ"
SPANISH_PLAIN = "aeiouun"

# The SQL fold maps these before trimming and lower-casing; Ñ is the only
# capital it handles, so other capital accents survive.
SQL_ACCENTED = "áéíóúüñÑ"
SQL_PLAIN = "aeiouunn"

# Python's str.strip() removes Unicode White_Space plus the four information
# separators U+001C..U+001F; Java's (?U)\s covers the former.
_PY_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# Outer space separators (category Zs) only: tabs and newlines stay.
_ZS_OUTER_SPACE = r"^\p{Zs}+|\p{Zs}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove outer white space exactly as Python's ``str.strip()`` does."""
    return F.regexp_replace(_col(c), _PY_OUTER_SPACE, "")


def fold_spanish(c: Column | str) -> Column:
    """Strip outer white space, lower-case, then map á é í ó ú ü ñ to ASCII."""
    return F.translate(F.lower(strip_space(c)), SPANISH_ACCENTED, SPANISH_PLAIN)


def fold_sql(c: Column | str) -> Column:
    """Map á é í ó ú ü ñ Ñ first, then trim outer space separators, lower-case."""
    mapped = F.translate(_col(c), SQL_ACCENTED, SQL_PLAIN)
    return F.lower(F.regexp_replace(mapped, _ZS_OUTER_SPACE, ""))


def _decomposing_udf(strip: bool, lower: bool):
    """Build a self-contained pandas UDF (pickled by value, so workers need
    nothing but the Python standard library)."""

    @F.pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(x):
            if x is None:
                return None
            if strip:
                x = x.strip()
            x = "".join(ch for ch in unicodedata.normalize("NFKD", x) if not unicodedata.combining(ch))
            return x.lower() if lower else x

        return names.map(one)

    return decompose


def strip_accents_udf():
    """NFKD, then drop combining characters; case and spaces are kept."""
    return _decomposing_udf(strip=False, lower=False)


def fold_unicode_udf():
    """Strip outer white space, NFKD, drop combining characters, lower-case."""
    return _decomposing_udf(strip=True, lower=True)


JVM_FOLDS = {"spanish": fold_spanish, "sql": fold_sql}
FOLD_NAMES = ("unicode", "spanish", "sql")
