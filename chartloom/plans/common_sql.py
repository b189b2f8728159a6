"""DuckDB SQL fragments shared by the reference queries of several jobs."""

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
BLANK_LINE = "chr(10) || chr(10)"


def strip(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def collapse_whitespace(text: str) -> str:
    """Return SQL that collapses consecutive whitespace to a single space and trims the result."""
    return f"trim(regexp_replace({text}, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def draw(seed: int, purpose: str, *key: str) -> str:
    """Return SQL that hashes the seed, purpose and key to a deterministic pseudorandom integer."""
    return f"('0x' || substr(md5(concat_ws(':', '{seed}:{purpose}', {', '.join(key)})), 1, 15))::BIGINT"


def rule_entries(list_name: str) -> str:
    """Return a subquery that selects the entries of a rule list."""
    return f"(SELECT entry FROM rule_lists WHERE list_name = '{list_name}')"


def rule_entry_positions(list_name: str) -> str:
    """Return a subquery that selects each distinct entry of a rule list and its first position."""
    return f"(SELECT entry, min(pos) AS pos FROM rule_lists WHERE list_name = '{list_name}' GROUP BY entry)"


def with_holdout(query: str, key: str, val_fraction: float) -> str:
    """Wrap a query to add a ``split`` column that assigns each row to train or val."""
    return f"""
SELECT *, CASE
    WHEN row_number() OVER (ORDER BY {draw(123, "holdout", key)}, {key}) <= ceil({val_fraction} * count(*) OVER ()) THEN 'val'
    ELSE 'train' END AS split
FROM ({query})"""


def shuffle_position(seed: int, *key: str) -> str:
    """Return SQL for a row's zero-based position in the shuffled order of its split."""
    return f"row_number() OVER (PARTITION BY split ORDER BY {draw(seed, 'order', *key)}, {', '.join(key)}) - 1"
