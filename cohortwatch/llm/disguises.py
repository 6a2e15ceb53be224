"""Rules for detecting known insults obfuscated by character insertion or word splitting.

A padded word contains the insult as a subsequence, but so do some benign words ("scum" in "scrum"),
and some splits produce two benign words ("lo ser"). The clean training texts are used to identify
these false positives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import combinations, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwatch.llm.sentences import WINDOW_WORDS, Halves
from cohortwatch.operators.small_tables import local_table

_MAX_INSERTED = 2
_PADDED_WORDS_SCHEMA = pa.schema(
    {"word": pa.string(), "insult": pa.string(), "inserted": pa.int32()}
)


def _is_subsequence(pattern: str, word: str) -> bool:
    remaining = iter(word)
    return all(character in remaining for character in pattern)


@dataclass(frozen=True)
class ObfuscationRules:
    """Maximum insertions per insult (``tolerance``) and split spellings to match (``halves``)."""

    tolerance: Mapping[str, int] = field(default_factory=dict)
    halves: Halves = ()

    @classmethod
    def learn(
        cls, insults: Collection[str], clean_words: DataFrame
    ) -> ObfuscationRules:
        """Learn rules from the vocabulary in the ``word`` column of ``clean_words``.

        Allow half the insertions needed to turn an insult into a clean word, and keep splits with
        at least one out-of-vocabulary fragment.
        """
        distances = _min_insertions(insults, clean_words)
        tolerance = {
            word: distances.get(word, 2 * _MAX_INSERTED) // 2
            for word in sorted(insults)
        }
        return cls(tolerance, _distinctive_splits(insults, clean_words))

    def paddings(self, words: Iterable[str]) -> Iterator[tuple[str, str, int]]:
        """Yield (word, insult, insertion count) for each insult found with inserted characters."""
        insults_by_signature = defaultdict(list)
        for insult, max_insertions in self.tolerance.items():
            for insertions in range(1, max_insertions + 1):
                insults_by_signature[
                    insult[0], insult[-1], len(insult) + insertions
                ].append(insult)
        for word in words:
            for insult in insults_by_signature.get(
                (word[:1], word[-1:], len(word)), ()
            ):
                if _is_subsequence(insult, word):
                    yield word, insult, len(word) - len(insult)


def _min_insertions(insults: Collection[str], clean_words: DataFrame) -> dict[str, int]:
    permissive_rules = ObfuscationRules(dict.fromkeys(insults, 2 * _MAX_INSERTED))

    def find_padded_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = list(permissive_rules.paddings(batch["word"].to_pylist()))
            yield pa.RecordBatch.from_struct_array(
                pa.array(hits, pa.struct(_PADDED_WORDS_SCHEMA))
            )

    padded_words = clean_words.mapInArrow(
        find_padded_words, from_arrow_schema(_PADDED_WORDS_SCHEMA)
    )
    return dict(padded_words.groupBy("insult").agg(F.min("inserted")).collect())


def _distinctive_splits(insults: Collection[str], clean_words: DataFrame) -> Halves:
    splits = [
        tuple(
            word[start:stop] for start, stop in pairwise((0, *split_points, len(word)))
        )
        for word in sorted(insults)
        for num_fragments in WINDOW_WORDS
        for split_points in combinations(range(1, len(word)), num_fragments - 1)
    ]
    fragments = local_table(
        clean_words.sparkSession, zip(set().union(*splits)), "word string"
    )
    matched_df = clean_words.join(broadcast(fragments), "word", "left_semi")
    clean_fragments = {row["word"] for row in matched_df.collect()}
    return [split for split in splits if not clean_fragments.issuperset(split)]
