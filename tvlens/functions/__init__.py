"""Column expressions built from Spark's built-in functions; they stay inside the JVM."""

from tvlens.functions.text import fold_keyword, trim_spaces, fold_text
from tvlens.functions.viewing import content_type, favourite_type, taste, activity_level
from tvlens.functions.genres import rule_genre, in_taxonomy

__all__ = [
    "fold_keyword", "trim_spaces", "fold_text", "content_type", "favourite_type", "taste",
    "activity_level", "rule_genre", "in_taxonomy",
]
