"""Defaults shared by the jobs: the reporting clock, thresholds and text classes."""

# Default reporting instant used where a job compares with "now".
DEFAULT_AS_OF = "2025-07-01 00:00:00"

# Oldest report time that the data-quality check still treats as plausible.
DEFAULT_OLDEST = "2020-01-01 00:00:00"

# Address of the first comment page; page N > 1 is this plus "?p=N".
DEFAULT_BASE_URL = "https://plates.example/komentarze"

# Upper limits of the report table's text columns (characters).
MAX_PLATE_LEN = 20
MAX_REGION_LEN = 10
MAX_AUTHOR_LEN = 255
# Lengths the extractors cut author and comment to.
AUTHOR_CUT = 255
COMMENT_CUT = 1000

# Unicode whitespace as Python's str.isspace() defines it: ASCII controls
# \t \n \v \f \r, the separators U+001C-U+001F, space, NEL, no-break space,
# Ogham space, U+2000-U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.  Written as a Java
# regex character class so it can be used inside JVM regular expressions.
WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# The same characters, for functions that take them one by one.
WS_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
