"""Date and time expressions. All use UTC, regardless of the session time zone."""

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Timestamp formats for requests and dump file names, each with its validation regex.
_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TEXT_SHAPE = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_NAME_FORMAT = "yyyyMMdd HHmmss"
_NAME_SHAPE = r"(?!0000)\d{8} \d{6}"


def floor_div(dividend: str, divisor: int) -> str:
    """Divide and round towards negative infinity, so that times before 1970 fall into the correct bucket."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"


def millis_to_timestamp(epoch_ms: str) -> str:
    """Convert epoch milliseconds to a timestamp, floored to the second."""
    return f"timestamp_seconds({floor_div(epoch_ms, 1000)})"


def bucket_start(ts: str, bucket_seconds: int) -> str:
    """Floor a timestamp to the start of its fixed-width time bucket."""
    return f"timestamp_seconds({floor_div(f'unix_seconds({ts})', bucket_seconds)} * {bucket_seconds})"


def utc_day(ts: str) -> str:
    return (
        f"date_from_unix_date(int({floor_div(f'unix_seconds({ts})', SECONDS_PER_DAY)}))"
    )


def utc_day_of_millis(epoch_ms: str) -> str:
    return f"date_from_unix_date(int({floor_div(epoch_ms, SECONDS_PER_DAY * 1000)}))"


def utc_hour(ts: str) -> str:
    return f"int(pmod(unix_seconds({ts}), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"


def seconds_between(start_ts: str, end_ts: str) -> str:
    return f"((unix_micros({end_ts}) - unix_micros({start_ts})) / 1e6)"


def days_between(start_ts: str, end_ts: str) -> str:
    return f"({seconds_between(start_ts, end_ts)} / {SECONDS_PER_DAY})"


def format_utc_millis(epoch_ms: str) -> str:
    """Format epoch milliseconds as 'yyyy-MM-dd HH:mm:ss'."""
    return f"string(timestampadd(SECOND, {floor_div(epoch_ms, 1000)}, TIMESTAMP_NTZ '1970-01-01 00:00:00'))"


def parse_utc_text(text: str) -> str:
    """Parse a `format_utc_millis` string into a timestamp. Return null for other formats and invalid dates."""
    return rf"IF({text} RLIKE r'\A{_TEXT_SHAPE}\z', {_parse_timestamp(text, _TEXT_FORMAT)}, NULL)"


def format_dump_name(min_ms: str, max_ms: str) -> str:
    """Build the dump file name '<start>-<end>.json' for the given time range."""
    start, end = (
        f"translate({format_utc_millis(bound)}, '-:', '')" for bound in (min_ms, max_ms)
    )
    return f"concat({start}, '-', {end}, '.json')"


def parse_dump_name(name: str) -> str:
    """Parse a `format_dump_name` file name into a struct of ``start`` and ``end``, or null if either is invalid."""
    start, end = (
        _parse_timestamp(f"substring({name}, {pos}, {len(_NAME_FORMAT)})", _NAME_FORMAT)
        for pos in (1, 17)
    )
    bounds = f"IF({start} IS NULL OR {end} IS NULL, NULL, named_struct('start', {start}, 'end', {end}))"
    return rf"IF({name} RLIKE r'\A{_NAME_SHAPE}-{_NAME_SHAPE}\.json\z', {bounds}, NULL)"


def _parse_timestamp(text: str, pattern: str) -> str:
    return f"try_to_timestamp(concat({text}, 'Z'), '{pattern}X')"
