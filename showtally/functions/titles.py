"""Titles and feature lists as cinemas type them: ``Red Sun（数字3D）`` and ``数字3D|国语``."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the tag in a title's full-width parentheses to its projection formats.
FORMATS = {
    "数字": "数字2D",
    "数字3D": "数字3D",
    "数字IMAX": "IMAX2D",
    "数字IMAX3D": "IMAX3D",
    "CINITY": "CINITY2D,CINITY3D",
    "杜比视界": "杜比视界2D,杜比视界3D",
    "中国巨幕": "中国巨幕2D,中国巨幕3D",
}

# Projection format for titles without a format tag.
DEFAULT_FORMAT = FORMATS["数字"]

# Soundtrack languages and dialects recognised in a feature list.
LANGUAGES = tuple("""
    国语 英语 日语 韩语 俄语 法语 德语 粤语 泰语 西班牙语 印度语 阿拉伯语 保加利亚语 波兰语 丹麦语 荷兰语
    罗马尼亚语 蒙古语 闽南语 葡萄牙语 瑞典语 土耳其语 维吾尔语 意大利语 越南语 武汉话 四川方言 河南方言
    湖北方言 湖南方言 陕西方言 泰米尔语
    """.split())

# Placeholder for a null format or feature list when the two are compared.
MISSING_TEXT = "nan"

# Java's \s is ASCII-only, but titles also contain non-breaking and ideographic spaces.
_WHITESPACE_PATTERN = r"[\t-\r\p{Z}]"
_FULL_WIDTH_TAG_PATTERN = r"（([^）\n]*+)）"
_ASCII_TAG_PATTERN = r"\([^)\n]*+\)"


def clean_title(title: str | Column) -> Column:
    """Remove parenthesized tags and whitespace. Tags do not nest, and mixed full-width/ASCII pairs are kept."""
    return F.regexp_replace(
        title,
        f"{_FULL_WIDTH_TAG_PATTERN}|{_ASCII_TAG_PATTERN}|{_WHITESPACE_PATTERN}+",
        "",
    )


def extract_title_format(
    title: str | Column, formats: Mapping[str, str] = FORMATS
) -> Column:
    """Look up the format for the title's first full-width tag, returning null if there is no match."""
    format_map = F.create_map(
        *[F.lit(text) for entry in formats.items() for text in entry]
    )
    return F.try_element_at(
        format_map.cast("map<string,string>"),
        F.regexp_extract(title, _FULL_WIDTH_TAG_PATTERN, 1),
    )


def split_features(features: Column) -> Column:
    """Split a ``|``-delimited feature list into trimmed entries, keeping empty ones."""
    stripped = F.regexp_replace(
        features, rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )
    return F.split(stripped, rf"{_WHITESPACE_PATTERN}*\|{_WHITESPACE_PATTERN}*")


def count_features(
    features_col: str,
    title_col: str,
    formats: Mapping[str, str] = FORMATS,
    languages: Collection[str] = LANGUAGES,
) -> Column:
    """Count the recognised entries in a feature list.

    An entry counts if it is a known language, a known format, or a substring of the title's format.
    Empty entries match any format, and duplicates are counted each time.
    """
    title_format = F.coalesce(
        extract_title_format(title_col, formats), F.lit(MISSING_TEXT)
    )
    entries = split_features(F.coalesce(features_col, F.lit(MISSING_TEXT)))
    known_features = [*formats.values(), *languages]
    return F.size(
        F.filter(
            entries,
            lambda entry: entry.isin(known_features) | title_format.contains(entry),
        )
    )
