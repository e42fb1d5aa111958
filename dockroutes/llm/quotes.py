"""Separate a message's original text from its quoted text, by quote depth."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

QUOTE_MARKERS = re.compile(r"(?:[ \t]*+>)++")
LINE_END = re.compile(r"\r?\n")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])|\n\s*\n")
WORD = re.compile(r"\w+")
# Attribution lines that email clients add before a quote, in English, German, French and Spanish.
ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb\b[^:]{0,80}|a écrit|escribió)\s*:\s*$"
)
CODE_FENCE = "```"


def _lines_by_depth(text: str) -> list[tuple[int, str]]:
    """Return each line's quote depth and text, dropping quote markers and attribution lines."""
    lines = []
    in_code_block = False
    last_nonblank = None
    for line in LINE_END.split(text):
        in_code_block ^= (
            line.lstrip().startswith(CODE_FENCE) and line.count(CODE_FENCE) == 1
        )
        markers = None if in_code_block else QUOTE_MARKERS.match(line)
        depth, body = (
            (markers[0].count(">"), line[markers.end() :]) if markers else (0, line)
        )
        if body.strip():
            if last_nonblank is not None:
                prev_depth, prev_body = lines[last_nonblank]
                if depth > prev_depth and ATTRIBUTION.search(prev_body):
                    del lines[last_nonblank:]
            last_nonblank = len(lines)
        lines.append((depth, body))
    return lines


def _tokenize_passages(lines: list[str]) -> Iterator[list[str]]:
    """Yield the words of each line and each sentence. Sentences still match after rewrapping."""
    for passage in dict.fromkeys([*lines, *SENTENCE_END.split("\n".join(lines))]):
        yield WORD.findall(passage.casefold())


def parse_message(text: str, min_words: int) -> tuple[str, list[tuple[int, str, int]]]:
    """Return the unquoted text and ``(depth, normalized_text, word_count)`` per distinct passage.

    Depth 0 is the author's own text. Normalized text is case-folded, with punctuation removed.
    """
    lines = _lines_by_depth(text)
    passages = {
        (depth, " ".join(words), len(words))
        for depth, block in groupby(lines, itemgetter(0))
        for words in _tokenize_passages([body for _, body in block])
        if len(words) >= min_words
    }
    if any(depth for depth, _ in lines):
        text = "\n".join(body for depth, body in lines if not depth).strip()
    return text, sorted(passages)
