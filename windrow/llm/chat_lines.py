"""Line-level feature extraction for the transcript parser: speaker markers and line shape."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

LINE_BREAK_PATTERN = r"\r\n|\r|\n"

_SPEAKER_PATTERN = r"[^\W\d_][\w.'-]{0,19}(?: [\w.'-]{1,20}){0,2}"
_TIME_PATTERN = r"\d{1,2}:\d\d(?::\d\d)?"

# Matches ``Name:``, ``**Name:**``, ``### Name``, ``[Name]``, ``<Name>`` or ``<|name|>``,
# optionally preceded by a timestamp.
_MARKER_PATTERN = re.compile(
    rf" {{0,3}}(?:[\[(]?{_TIME_PATTERN}[\])]? +)?"
    rf"(?:(?P<colon>{_SPEAKER_PATTERN}) ?:(?= |$)"
    rf"|\*\*(?P<bold>{_SPEAKER_PATTERN})(?::\*\*|\*\*:)"
    rf"|#{{1,4}} (?P<heading>{_SPEAKER_PATTERN})(?::|$)"
    rf"|\[(?P<square>{_SPEAKER_PATTERN})\]:?"
    rf"|<\|?(?P<angle>{_SPEAKER_PATTERN})\|?>) ?"
)


class Features(NamedTuple):
    """A line's categorical features; the first three are empty for a line without a marker.

    ``speaker`` is the name in the marker. ``style`` is whether its format matches the transcript's
    first marker, and ``recurrence`` is how many markers ago the name was last seen.
    """

    speaker: str
    style: str
    recurrence: str
    setting: str
    length: str
    ending: str


class Line(NamedTuple):
    """A line's zero-based number, its features, and its text without the marker."""

    number: int
    features: Features
    body: str


def extract_line_features(lines: Sequence[str]) -> Iterator[Line]:
    """Extract features for each line of one transcript, skipping blank lines."""
    last_seen: dict[str, int] = {}
    first_style = None
    n_markers = 0
    in_code_block = False
    for line_number, line in enumerate(lines):
        if not line.strip():
            continue
        marker = _MARKER_PATTERN.match(line)
        speaker = style = recurrence = ""
        if marker:
            speaker = marker[marker.lastgroup].casefold()
            first_style = first_style or marker.lastgroup
            style = "usual" if marker.lastgroup == first_style else "other"
            recurrence = str(min(3, n_markers - last_seen.get(speaker, n_markers)))
            last_seen[speaker] = n_markers
            n_markers += 1
        body = line[marker.end() :] if marker else line
        setting = "code" if in_code_block else "prose"
        last_char = body.rstrip()[-1:]
        ending = last_char if last_char in "?!.:" else "other"
        length = str(min(5, len(body).bit_length() // 2))
        yield Line(
            line_number,
            Features(speaker, style, recurrence, setting, length, ending),
            body,
        )
        in_code_block ^= body.lstrip().startswith("```") and body.count("```") == 1
