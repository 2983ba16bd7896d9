"""Default parameters of the lexicon build.

Every job takes these as keyword arguments; the values here are the defaults the
catalogue build has always used.
"""

# Record type of the catalogue rows the lexicon uses (compared exactly, no trimming).
DICT_TYPE = "100203"

# Kept character range, inclusive: CJK Unified Ideographs U+4E00 to U+9FA5.
HAN_FIRST = "\u4e00"
HAN_LAST = "\u9fa5"
# Regex matching every code point outside the kept range.
NON_HAN_PATTERN = "[^\u4e00-\u9fa5]"

# Real category codes; 0 is reserved for the global (all categories) scope.
CATEGORIES = tuple(range(1, 46))
GLOBAL_SCOPE = 0

# Frequency cut per slice.
TOP_K = 50

# Positions (1-based, in the cleaned name) counted by the positional tables.
POSITIONS = (2, 3, 4)

# Word lengths built and published.
LENGTHS = (2, 3, 4)

# Inclusive minimum count of an appended character in per-category words.
MIN_COUNT = 10

# Search index the documents go to, and the document field used as id.
INDEX_NAME = "goods-category"
ID_FIELD = "name"

# Byte-order mark that may start the first line of a dictionary file.
BOM = "\ufeff"
