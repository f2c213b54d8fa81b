"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense: Java's Unicode-aware
# \s plus the four information separators U+001C..U+001F, which common
# string strip functions also treat as white space.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def py_strip(col: Column | str) -> Column:
    """Strip surrounding Unicode white space; null stays null.

    Text that begins and ends with visible ASCII characters, as most does, is
    told by these two and skips the pattern.
    """
    c = F.col(col) if isinstance(col, str) else col
    visible = F.left(c, F.lit(1)).between("!", "~") & F.right(c, F.lit(1)).between("!", "~")
    return F.when((c == "") | visible, c).otherwise(F.regexp_replace(c, _EDGE_SPACE, ""))
