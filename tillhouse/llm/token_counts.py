"""Incrementally maintained token totals by source, language and tokenizer version.

Each document change appends signed entries to a journal: one that retracts its previous counts and
one that adds its new counts. Totals are updated by the sum of a batch's entries, so only changed
texts are tokenized. Entries, totals and the batch id are committed in one atomic load.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.constants import text_array
from tillhouse.llm.batches import Batches, map_batches
from tillhouse.llm.corpus import broadcast_if_small, deduplicate_by_key
from tillhouse.llm.vocabularies import Vocabulary
from tillhouse.operators.unions import union_all
from tillhouse.schemas import COUNT, ID, TEXT, Table, schema
from tillhouse.sources.store import TableStore
from tillhouse.workspace import Workspace

_GROUP_FIELDS = dict(source=TEXT, lang=TEXT, tokenizer=TEXT)
_COUNT_FIELDS = dict(n_docs=COUNT, n_tokens=COUNT, n_bytes=COUNT)

JOURNAL = Table(
    "token_journal", schema(batch_id=TEXT, doc_id=ID, **_GROUP_FIELDS, **_COUNT_FIELDS)
)
TOTALS = Table("token_totals", schema(**_GROUP_FIELDS, **_COUNT_FIELDS))


class TokenLedger:
    """Maintains the journal and totals tables, tokenizing new texts with every given vocabulary."""

    def __init__(self, store: TableStore, vocabularies: Sequence[Vocabulary]):
        self._store = store
        self._vocabularies = list(dict.fromkeys(vocabularies))

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` for each non-empty group."""
        return self._store.read(TOTALS)

    def document_counts(self) -> DataFrame:
        """Return the current counts for each document and tokenizer."""
        return _sum_journal_entries(self._store.read(JOURNAL), "doc_id")

    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. If its id is already committed, do nothing and return False.

        ``upserts`` has the ``doc_id``, ``text``, ``source`` and ``lang`` of new and updated
        documents; its ids are handled by ``deduplicate_by_key``. ``deletes`` has a ``doc_id`` and
        takes precedence over upserts. It may safely contain unknown, null and duplicate ids. Other
        columns are ignored.

        A changed document's counts are retracted for all tokenizer versions, since they describe
        its old text. Null text is treated as empty. A null source or language forms its own group.
        """
        with self._store.load() as load, Workspace(self._store.spark) as workspace:
            idempotency_key = f"token batch {batch_id}"
            if idempotency_key in load.notes:
                return False
            load.notes[idempotency_key] = True
            id_dfs = [
                df.select("doc_id") for df in (upserts, deletes) if df is not None
            ]
            if not id_dfs:
                return True
            changed_ids = broadcast_if_small(workspace.store(union_all(id_dfs)))
            previous_counts = _sum_journal_entries(
                load.read(JOURNAL).join(changed_ids, "doc_id", "left_semi"), "doc_id"
            )
            entries = previous_counts.withColumns(
                {name: -F.col(name) for name in _COUNT_FIELDS}
            )
            if upserts is not None:
                new_counts = self._count(upserts)
                if deletes is not None:
                    new_counts = new_counts.join(
                        deletes.select("doc_id"), "doc_id", "left_anti"
                    )
                entries = entries.unionByName(new_counts)
            entries = load.append(
                JOURNAL, entries.withColumn("batch_id", F.lit(batch_id))
            )
            load.replace(
                TOTALS,
                _sum_journal_entries(load.read(TOTALS).union(TOTALS.conform(entries))),
            )
        return True

    def _count(self, docs: DataFrame) -> DataFrame:
        text = F.coalesce("text", F.lit("")).alias("text")
        docs = deduplicate_by_key(
            docs.select(F.col("doc_id").cast("long"), text, "source", "lang")
        )
        doc_counts = map_batches(
            docs.withColumn("n_bytes", F.octet_length("text").cast("long")),
            _count_tokens,
            "doc_id long, source string, lang string, n_bytes long, counts array<long>",
            self._vocabularies,
        )
        versions = text_array(vocabulary.version for vocabulary in self._vocabularies)
        counts_by_version = F.explode(F.map_from_arrays(versions, "counts")).alias(
            "tokenizer", "n_tokens"
        )
        return doc_counts.select("*", counts_by_version, F.lit(1).alias("n_docs")).drop(
            "counts"
        )


def _sum_journal_entries(entries: DataFrame, *keys: str) -> DataFrame:
    sums = entries.groupBy(*keys, *_GROUP_FIELDS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_FIELDS)
    )
    return sums.filter(F.col("n_docs") != 0)


def _count_tokens(batches: Batches, vocabularies: list[Vocabulary]) -> Batches:
    counters = None
    for batch in batches:
        counters = counters or [vocabulary.counter() for vocabulary in vocabularies]
        texts = (text.as_py() for text in batch["text"])
        counts = [[counter(text) for counter in counters] for text in texts]
        yield batch.drop_columns("text").append_column("counts", pa.array(counts))
