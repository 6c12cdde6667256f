"""Mapping of session and checkout traffic sources to the five marketing channels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spendtrace.functions.columns import to_sql_literals

ChannelSources = Mapping[str, Sequence[str]]

# The cleaned utm_source values that map to each channel. A null source is treated as "".
CHANNEL_SOURCES = {
    "meta": ("facebook", "fb", "instagram", "ig", "meta"),
    "google": ("google", "adwords", "youtube"),
    "email": ("email", "klaviyo", "newsletter"),
    "organic": ("", "organic", "direct"),
}
UNMAPPED_CHANNEL = "other"
CHANNELS = (*CHANNEL_SOURCES, UNMAPPED_CHANNEL)
PAID_CHANNELS = ("meta", "google")
CHANNEL_BITS = {channel: 1 << index for index, channel in enumerate(CHANNELS)}
# The label for report rows that roll up all channels.
ALL_CHANNELS = "all"

# Unicode space separators (category Zs), which exclude tabs and line breaks.
_SPACE_SEPARATORS = "".join(
    map(chr, [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)


def clean_source(source: str) -> str:
    """Build SQL to lowercase a source and trim leading and trailing Unicode spaces."""
    # Trimming by a set of characters is slow, and ASCII strings only need the plain space trimmed.
    is_ascii = f"length({source}) = octet_length({source})"
    return (
        f"lower(if({is_ascii}, trim({source}), btrim({source}, '{_SPACE_SEPARATORS}')))"
    )


def source_to_channel(
    cleaned_source: str, channel_sources: ChannelSources = CHANNEL_SOURCES
) -> str:
    """Build SQL to map a cleaned source to its channel by exact match. The result is never null."""
    entries = ", ".join(
        to_sql_literals([source, channel])
        for channel, sources in channel_sources.items()
        for source in sources
    )
    return f"coalesce(map({entries})[coalesce({cleaned_source}, '')], '{UNMAPPED_CHANNEL}')"


def is_paid(channel: str) -> Column:
    """Return whether the channel is a paid channel."""
    return expr(f"{channel} IN ({to_sql_literals(PAID_CHANNELS)})")


def channel_bit(channel: str) -> Column:
    """Encode the channel as a bit flag, so that `bit_or` can aggregate channels into a bitmask."""
    entries = ", ".join(f"'{name}', {bit}" for name, bit in CHANNEL_BITS.items())
    return expr(f"map({entries})[{channel}]")


def explode_channels() -> Column:
    """Generate one row for each of the five channels."""
    return expr(f"explode(array({to_sql_literals(CHANNELS)}))")


def explode_channel_rollup() -> Column:
    """Generate one row for the input row's `channel` and one for the all-channels rollup."""
    return expr(f"explode(array(channel, '{ALL_CHANNELS}'))")
