"""Fixed business domains of the service, used as default parameters by the operators.

The operators take these as arguments, so another service's codes can be passed instead.
"""

# App code (case-sensitive) -> content type. Codes outside this mapping are not content.
APP_TYPES = {
    "CHANNEL": "Truyen Hinh",
    "RELAX": "Giai Tri",
    "CHILD": "Thieu Nhi",
    "FIMS": "Phim Truyen",
    "VOD": "Phim Truyen",
    "KPLUS": "The Thao",
    "SPORT": "The Thao",
}

# Order in which tied totals pick the favourite type (first wins).
FAVOURITE_TIE_ORDER = ["Truyen Hinh", "Phim Truyen", "The Thao", "Thieu Nhi", "Giai Tri"]

# Order of the type names inside the taste string, and of the Total_* columns.
TASTE_ORDER = ["Giai Tri", "Phim Truyen", "The Thao", "Thieu Nhi", "Truyen Hinh"]

# An account is 'High' activity when it is active on more than this many distinct days.
ACTIVE_DAYS_THRESHOLD = 4

# Contract value that marks a test box.
INVALID_CONTRACT = "0"

# The genres a keyword may be labelled with.
GENRES = [
    "Action", "Romance", "Comedy", "Horror", "Animation", "Drama", "C Drama", "K Drama",
    "Sports", "Music", "Reality Show", "TV Channel", "News",
]

# Lexical genre rules: (genre, words), tried in this order; a lower-cased keyword containing
# any of the words gets the genre.
GENRE_RULES = [
    ("TV Channel", ["vtv", "htv", "channel"]),
    ("Reality Show", ["running", "master key", "reality"]),
    ("Romance", ["sex", "romantic", "love"]),
    ("Drama", ["potter", "hogwarts"]),
]

# Separator between keyword and genre in a model reply line.
REPLY_SEPARATOR = "###"

# Keywords per model request.
BATCH_SIZE = 100

# Model request settings.
MODEL_SETTINGS = {"temperature": 0.0, "top_p": 0.9, "max_tokens": 8192}

# Month folder prefixes of the search comparison and the period names they get.
SEARCH_PERIODS = {"June": "202206", "July": "202207"}


def total_column(type_name: str) -> str:
    """Column name of a type's total, e.g. 'Giai Tri' -> 'Total_Giai_Tri'."""
    return "Total_" + type_name.replace(" ", "_")


def share_column(type_name: str) -> str:
    """Column name of a type's share, e.g. 'Giai Tri' -> 'share_giai_tri'."""
    return "share_" + type_name.replace(" ", "_").lower()
