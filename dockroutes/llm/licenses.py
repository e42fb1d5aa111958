"""Find licences through a positional index of their rarest words, with built-in functions only.

The index maps a rare word to the templates that have it, and to its offset in each. A word of a
file at position ``p`` votes for each such template beginning at ``p - offset``, so postings
intersect where their relative positions agree. Only there are the key phrases verified and the
wording scored. The index is a literal of the plan, so the scan is one stage without a shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.llm.corpus import ascii_lower, expand_struct, let, or_empty
from dockroutes.llm.license_templates import BASE_PHRASES, NOTICES, Template

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS = 4
MIN_ALIGNMENT_VOTES = 2
# How far a word may have been moved by insertions and deletions.
SLACK_WORDS = 5
MIN_SCORE = 0.6
MENTION_SCORE = 0.5

ENTRIES_SCHEMA = """array<struct<
    label string, is_base boolean, votes int, required array<string>, excluded array<string>,
    terms array<struct<word string, weight double>>>>"""


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def build_index(
    base: Sequence[Template], notices: Sequence[Template]
) -> tuple[list[dict], dict[str, list[tuple[int, int]]]]:
    """An entry per template, and the ``(template, offset)`` postings of each indexed word.

    IDF is taken over the templates. A notice is indexed by its rarest third, and by four words at
    least, longer words first among equals. A base phrase needs the votes of all its words.
    """
    templates = [*base, *notices]
    texts = [_words(template.text) for template in templates]
    if not texts or not all(texts):
        raise ValueError("A scan needs templates, and each template needs words")
    holders = Counter(word for words in texts for word in set(words))
    idf = {word: math.log(1 + len(texts) / count) for word, count in holders.items()}
    entries, postings = [], defaultdict(list)
    for number, (template, words) in enumerate(zip(templates, texts)):
        is_base = number < len(base)
        rarest = sorted(
            enumerate(words), key=lambda term: (-idf[term[1]], -len(term[1]))
        )
        for offset, word in (
            rarest if is_base else rarest[: max(INDEXED_WORDS, len(words) // 3)]
        ):
            postings[word].append((number, offset))
        total = sum(map(idf.get, words))
        entries.append(
            {
                "label": template.label,
                "is_base": is_base,
                "votes": (
                    len(words) if is_base else min(MIN_ALIGNMENT_VOTES, len(words))
                ),
                "required": [
                    f" {' '.join(_words(phrase))} " for phrase in template.required
                ],
                "excluded": [
                    f" {' '.join(_words(phrase))} " for phrase in template.excluded
                ],
                "terms": [
                    {"word": word, "weight": idf[word] / total} for word in words
                ],
            }
        )
    return entries, dict(postings)


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _find_alignments(words: Column, entries: list[dict], postings: dict) -> Column:
    """Each ``template`` and ``start`` on which enough postings agree."""
    # A vote is one number, start * size + template, which sorts and compares cheaply.
    size = len(entries)
    templates = _json_literal(entries, ENTRIES_SCHEMA)
    shifts = {
        word: [number - at * size for number, at in held]
        for word, held in postings.items()
    }
    index = _json_literal(shifts, "map<string, array<bigint>>")

    def votes_of(at: Column) -> Column:
        return F.transform(
            index[words[at]], lambda shift: at.cast("long") * size + shift
        )

    def template_of(vote: Column) -> Column:
        return templates[F.pmod(vote, F.lit(size)).cast("int")]

    def agreed(votes: Column) -> Column:
        def has_enough(vote: Column, at: Column) -> Column:
            return vote == F.get(votes, at + template_of(vote).votes - 1)

        return F.filter(votes, has_enough)

    def aligned(vote: Column) -> Column:
        return F.struct(
            template_of(vote).alias("template"), F.floor(vote / size).alias("start")
        )

    found = F.array_compact(
        F.transform(words, lambda word, at: F.when(word.isin(*postings), at))
    )
    votes = F.sort_array(F.flatten(F.transform(found, votes_of)))
    return F.transform(F.array_distinct(let(votes, agreed)), aligned)


def _score_alignment(words: Column, alignment: Column) -> Column:
    """A notice's ``label`` and ``score``: the weight of its words found, or 0 if a phrase fails."""
    template = alignment.template
    start = alignment.start

    def around(first: Column, length: Column | int) -> Column:
        begin = F.greatest(first - SLACK_WORDS, F.lit(0))
        count = F.greatest(first + length + SLACK_WORDS - begin, F.lit(0))
        return F.slice(words, begin.cast("int") + 1, count.cast("int"))

    def phrases_hold(passage: Column) -> Column:
        has_required = F.forall(
            template.required, lambda phrase: passage.contains(phrase)
        )
        return has_required & ~F.exists(
            template.excluded, lambda phrase: passage.contains(phrase)
        )

    def weight_found(term: Column, offset: Column) -> Column:
        return (
            F.array_contains(around(start + offset, 1), term.word).cast("int")
            * term.weight
        )

    nearby = F.array_join(around(start, F.size(template.terms)), " ")
    holds = let(F.concat(F.lit(" "), nearby, F.lit(" ")), phrases_hold)
    weights = F.transform(template.terms, weight_found)
    score = F.round(
        F.aggregate(weights, F.lit(0.0), lambda total, weight: total + weight), 6
    )
    return F.struct(
        template.label.alias("label"), F.when(holds, score).otherwise(0).alias("score")
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Template] = NOTICES,
    base: Sequence[Template] = BASE_PHRASES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """The licences that every row names or quotes.

    Words are runs of digits, letters (A to Z lower-cased) and non-ASCII characters. ``n_base``
    counts the places where a ``base`` phrase stands; ``first_word`` and ``last_word`` are their
    least and greatest start, from 0, or null. ``labels`` adds to ``base_labels`` the notices that
    score ``min_score`` or more; both are sorted and joined by commas. ``score`` is the best such
    notice's share of IDF weight, else 0.5 for a bare mention, else 0, as for a null or empty text.
    """
    if not 0 < min_score <= 1:
        raise ValueError(f"The least score must lie in (0, 1], not {min_score}")
    entries, postings = build_index(base, notices)

    def matches(words: Column, alignments: Column) -> Column:
        quoted = F.filter(alignments, lambda alignment: ~alignment.template.is_base)
        scored = F.transform(
            quoted, lambda alignment: _score_alignment(words, alignment)
        )
        places = F.filter(alignments, lambda alignment: alignment.template.is_base)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            places.start.alias("starts"),
            places.template.label.alias("named"),
            F.filter(scored, lambda notice: notice.score >= min_score).alias("notices"),
        )

    found = let(
        F.regexp_extract_all(ascii_lower(or_empty("text")), F.lit(WORD), 0),
        lambda words: let(
            _find_alignments(words, entries, postings), partial(matches, words)
        ),
    )
    mention = F.when(F.size("starts") > 0, MENTION_SCORE).otherwise(0.0)
    return docs.select("doc_id", expand_struct(found)).select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"),
        F.array_max("starts").alias("last_word"),
        _format_labels(F.col("named")).alias("base_labels"),
        _format_labels(F.concat("named", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), mention).alias("score"),
    )
