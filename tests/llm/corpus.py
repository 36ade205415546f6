"""Builders for small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

from tests.support import get_physical_plan

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "nul\x00byte and\x1funit separator\x85next line\xa0no-break\u2028space",
    "Zoë Zoe\u0308 İstanbul ẞ 日本語のテキスト 🎬🎬 “quoted” ½ ٣",
    "it's we'll THEY'RE   three spaces\r\nand 12345 digits!!!   ",
    "x" * 5000,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """score size key doc target taken copies cutoff epochs host path rule verdict line lines
    removed place site node group row token_ids decoded n_words kept source_key text_hash""".split()


def create_documents_df(spark, rows):
    """Create a three-partition DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(rows):
    return rows.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text of short random words with a long-tailed frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("tenasoiru h"[int(d)].strip() or "l" for d in f"{n}7") for n in word_ids
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def has_no_python_udfs(df):
    return not re.search("Python|Pandas|Arrow", get_physical_plan(df))
