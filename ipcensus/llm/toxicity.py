"""Score documents for toxicity, clause by clause, with :mod:`ipcensus.llm.abuse_grammar`.

The grammar's patterns are fixed. The insult terms and their probabilities are learned by
:mod:`ipcensus.llm.insults`, so the same grammar works for languages without a built-in word list.
"""

import math
import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcensus.llm import abuse_grammar as grammar
from ipcensus.llm.batches import map_batches
from ipcensus.llm.rows import null_to_empty
from ipcensus.llm.transducers import best_path, compose

_CLAUSE = re.compile(r"[^.!?;\n]+")
_TOKEN = re.compile(r"[^\W\d_]+(?=n['’]t\b)|n['’]t\b|[^\W\d_]+|,")
_SCORE_SCHEMA = (
    "doc_id bigint, score double, "
    "matches array<struct<clause: string, pattern: string, weight: double>>"
)


class ClauseScorer:
    """Runs the grammar on clauses that pass a prefilter for insult and violence terms."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        self.machine = compose(grammar.lexicon(insults), grammar.build_clause_grammar())
        self.triggers = ahocorasick.Automaton()
        for entry in (*insults, *grammar.VIOLENCE.split()):
            self.triggers.add_word(entry.removesuffix(grammar.STEM_MARK), entry)
        self.triggers.make_automaton()

    def matches(self, text: str) -> list[tuple[str, str, float]]:
        """Return each distinct clause that the grammar accepts, with its pattern and weight."""
        lowered = text.lower()
        if not any(self.triggers.iter(lowered)):
            return []
        results = []
        for clause in dict.fromkeys(map(str.strip, _CLAUSE.findall(lowered))):
            if any(self.triggers.iter(clause)):
                weight, pattern = best_path(self.machine, _TOKEN.findall(clause))
                if weight:
                    results.append((clause, pattern, weight))
        return results


def score_toxicity(docs: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``score`` and the contributing ``matches`` for each input row.

    The score is the probability that at least one matched clause is abusive, and depends only on
    the text. It is 0 for null or empty text. Ids may be null, and duplicate rows are preserved.
    Texts are never truncated, extra columns are ignored, and empty input yields no rows.
    """
    scorer = ClauseScorer(insults)

    def score_batch(batch: pa.RecordBatch) -> Iterator[list]:
        matches = [scorer.matches(text) for text in batch["text"].to_pylist()]
        scores = [
            1.0 - math.prod(1 - weight for *_, weight in doc_matches)
            for doc_matches in matches
        ]
        yield [batch["doc_id"], scores, matches]

    texts = docs.select(F.col("doc_id").cast("long"), null_to_empty().alias("text"))
    return map_batches(texts, score_batch, _SCORE_SCHEMA)
