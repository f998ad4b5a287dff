"""Publication and load time rules.

Feeds write publication times in many formats, sometimes varying row by row.
:func:`parse_published` turns the common ones into instants and everything
else into NULL, so one bad value never fails a batch.  All conversions between
wall-clock time in a zone and instants are independent of the Spark session's
time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslake import DEFAULT_TZ

EPOCH = "1970-01-01 00:00:00"

# RFC 822 zone words and their numeric offsets.
ZONE_WORDS = {"GMT": "+0000", "UTC": "+0000", "Z": "+0000", "IST": "+0530"}

# Patterns tried, in order, on RFC 822 style text once the weekday is gone
# and the zone is numeric.
RFC_PATTERNS = (
    "d MMM yyyy HH:mm:ss Z",
    "d MMM yyyy HH:mm Z",
    "MMMM d, yyyy HH:mm Z",
    "MMMM d, yyyy HH:mm:ss Z",
)

_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"
_ZONELESS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"


def wall_to_instant(wall: Column, tz: str = DEFAULT_TZ) -> Column:
    """Instant of a ``timestamp_ntz`` wall-clock time read in zone ``tz``."""
    since = (wall - F.lit(EPOCH).cast("timestamp_ntz")).cast("interval second").cast("decimal(18,6)")
    return F.to_utc_timestamp(F.timestamp_micros((since * 1_000_000).cast("long")), tz)


def instant_to_wall(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock ``timestamp_ntz`` of instant ``ts`` on the clock of ``tz``."""
    micros = F.unix_micros(F.from_utc_timestamp(ts, tz))
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def local_date(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of instant ``ts`` in zone ``tz`` (NULL stays NULL)."""
    return instant_to_wall(ts, tz).cast("date")


def local_hour(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Hour of day (0-23) of instant ``ts`` on the clock of ``tz``."""
    return F.hour(instant_to_wall(ts, tz))


def parse_published(published: Column, tz: str = DEFAULT_TZ) -> Column:
    """Instant of a feed's publication text, or NULL when it is not a time.

    Accepted: RFC 822 with an optional weekday and a zone of ``+hhmm``,
    ``+hh:mm``, ``GMT``, ``UTC``, ``Z`` or ``IST``; ISO 8601 with an
    offset or ``Z``; ``Weekday, Month dd, yyyy HH:mm +hhmm``; and zone-less
    ``yyyy-MM-dd HH:mm[:ss]``, read as wall time in ``tz``.  Impossible
    dates, bare years, words and blanks give NULL.
    """
    s = F.trim(published)
    rfc = F.regexp_replace(s, r"^[A-Za-z]+,\s*", "")
    for word, offset in ZONE_WORDS.items():
        rfc = F.regexp_replace(rfc, rf"\s{word}$", f" {offset}")
    rfc = F.regexp_replace(rfc, r"\s([+-]\d{2}):(\d{2})$", " $1$2")
    candidates = [F.try_to_timestamp(rfc, F.lit(p)) for p in RFC_PATTERNS]
    candidates.append(F.when(s.rlike(_ISO_ZONED), s.try_cast("timestamp")))
    candidates.append(
        F.when(s.rlike(_ZONELESS), wall_to_instant(s.try_cast("timestamp_ntz"), tz))
    )
    return F.coalesce(*candidates)


def parse_load_time(text: Column, tz: str = DEFAULT_TZ) -> Column:
    """Instant of a stored ``YYYY-MM-DD HH:MM:SS[.ffffff]`` load stamp, read in ``tz``."""
    return wall_to_instant(F.trim(text).try_cast("timestamp_ntz"), tz)


def parse_load_date(text: Column) -> Column:
    """Date of a stored load day, written ``DD-MM_YYYY`` or ISO ``YYYY-MM-DD``."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("dd-MM_yyyy")).cast("date"),
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date")),
    )
