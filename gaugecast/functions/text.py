"""Expressions over labels and JSON text."""

from secrets import randbits

SHORT_NAME_LENGTH = 7

# Classifies a row's series as a named container, the pod sandbox or the pod total.
CONTAINER_KIND = """CASE WHEN container IS NOT NULL THEN 'container'
                         WHEN image IS NOT NULL THEN 'support'
                         ELSE 'upperlimit' END"""

_STRICT_JSON = """map('allowSingleQuotes', 'false',
                      'allowNonNumericNumbers', 'false',
                      'columnNameOfCorruptRecord', 'bad')"""

# Randomized so that input text cannot forge the end of the JSON envelope.
_JSON_SENTINEL = randbits(62)


def short_name(name: str) -> str:
    """Truncate a container instance name for chart legends. The result is not unique."""
    return f"""CASE WHEN {name} IS NULL THEN 'None'
                    WHEN length({name}) > {SHORT_NAME_LENGTH} THEN concat(left({name}, {SHORT_NAME_LENGTH}), '..')
                    ELSE {name} END"""


def decode_path(path: str) -> str:
    """URL-decode part of a scanned file's ``_metadata`` path, which Spark reports percent-encoded."""
    return f"url_decode(replace({path}, '+', '%2B'))"


def json_object(text: str, fields: str, result: str = "object") -> str:
    """Parse JSON text into a struct of ``fields``, or evaluate ``result`` with that struct bound to ``object``.

    Returns null unless the text is exactly one valid JSON object matching the schema. Spark stops parsing after the
    first JSON value, so the text is wrapped in an envelope with a trailing sentinel that the parser must reach.
    """
    envelope = f"""concat('{{"body":[', {text}, '],"seal":{_JSON_SENTINEL}}}')"""
    parsed = f"from_json({envelope}, 'body array<struct<{fields}>>, seal long, bad string', {_STRICT_JSON})"
    is_valid = f"frame.bad IS NULL AND frame.seal = {_JSON_SENTINEL}L AND size(frame.body) = 1 AND frame.body[0] IS NOT NULL"
    return f"transform(array({parsed}), frame -> IF({is_valid}, transform(frame.body, object -> {result})[0], NULL))[0]"


def is_json_object(text: str) -> str:
    return f"({json_object(text, 'any_field: string')} IS NOT NULL)"
