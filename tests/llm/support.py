"""Small synthetic corpora and single-machine reference implementations of the corpus operators."""

import random
import re
from collections.abc import Hashable, Iterable
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, for testing name collisions with input columns.
CLASHING_NAMES = (
    *(
        "row",
        "row_key",
        "text_key",
        "key",
        "keys",
        "copy",
        "node",
        "size",
        "label",
        "count",
        "spans",
        "values",
        "tie",
    ),
    *(
        "fingerprint",
        "score",
        "threshold",
        "rejected",
        "removed_spans",
        "tokens",
        "file",
        "first",
        "with.dot",
    ),
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` tuples."""
    return spark.createDataFrame(make_document_table(rows)).repartition(partitions)


def make_document_table(rows: Iterable[tuple]) -> pa.Table:
    def make_record(
        doc_id: int | None, text: str | None, lang: str | None = None
    ) -> dict:
        return {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": None if text is None else len(text),
        }

    return pa.Table.from_pylist([make_record(*row) for row in rows], DOCUMENT_SCHEMA)


def read_stored_documents(data_dir: str, column: str = "text") -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in CLASHING_NAMES if name not in df.columns),
    )


def clashing_columns_are_intact(df: DataFrame, *overwritten_columns: str) -> bool:
    table = df.toArrow()
    return all(
        set(table[name].to_pylist()) == {"mine"}
        for name in CLASHING_NAMES
        if name not in overwritten_columns
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    table = df.select(*columns or "*").toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def random_words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        f"{word}{index}" if index in positions else original
        for index, original in enumerate(text.split(" "))
    )


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = words_of(text)
    shingles = [
        b" ".join(words[start : start + shingle_words])
        for start in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_close_fingerprint_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
