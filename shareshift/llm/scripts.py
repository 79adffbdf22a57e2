"""Classify characters by Unicode script (writing system)."""

from __future__ import annotations

import unicodedata

# Unicode blocks of widely used scripts, as inclusive (first, last) code point ranges.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)),
    "Han": (
        (0x3005, 0x3007),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ),
}

# Code point ranges of scripts written without spaces between words.
UNSPACED_RANGES = [
    span
    for name in ("Han", "Kana", "Khmer", "Lao", "Myanmar", "Thai")
    for span in SCRIPT_RANGES[name]
]

# Script IDs start at 1 and follow the order above; 0 is reserved for non-word characters.
OTHER_SCRIPT_ID = len(SCRIPT_RANGES) + 1
NUM_SCRIPT_IDS = OTHER_SCRIPT_ID + 1
MARK = 0x80


def script_class(character: str) -> int:
    """Return the script ID for a letter, the script ID plus ``MARK`` for a combining mark, or 0 otherwise."""
    category = unicodedata.category(character)[0]
    if category not in "LM":
        return 0
    code_point = ord(character)
    indexed_ranges = enumerate(SCRIPT_RANGES.values(), 1)
    matching_ids = (
        script_id
        for script_id, ranges in indexed_ranges
        for first, last in ranges
        if first <= code_point <= last
    )
    return next(matching_ids, OTHER_SCRIPT_ID) + (MARK if category == "M" else 0)
