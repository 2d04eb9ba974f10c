"""Sample corpus tables for tests. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberbook import sql
from emberbook.llm.corpus import SCHEMAS, read_corpus
from emberbook.session import local_table

SYLLABLES = {
    "north": "th er in an on st ing wh sh ed ou ly".split(),
    "south": "ción ña ar os ll qu mi ga rr do ez ía".split(),
    "east": "же ни ко ст ра вы ль ща мо ту ги бе".split(),
}


def prose(seed, words=80, language="north"):
    """Generate random synthetic words, deterministic for a given seed and language."""
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two Words",
    "12 34 !? 56",
    "a a a a a a",
    "line one\nline one\n\n \n \nline one\r\nline one",
    "ÉCOLE école İstanbul ſ K \u00a0 no-break\u0085next\u2028line \x00 \x1c nul",
    "😀 emoji 👩‍👩‍👧 and 漢字 かな # * $ % & | < >",
    "y" * 200_000,
    prose("long", 40_000),
]


def create_texts_df(spark, texts, num_partitions=3):
    """Create a DataFrame of ``doc_id`` and ``text``, with sequential IDs starting at 0."""
    return documents(spark, list(enumerate(texts)), num_partitions)


def documents(spark, rows, num_partitions=3, schema="doc_id bigint, text string"):
    return local_table(spark, schema, rows).repartition(num_partitions)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class Corpus:
    """A directory of corpus tables, accessible from Spark, DuckDB and plain Python."""

    def __init__(self, spark, data_dir):
        self.spark, self.folder = spark, data_dir

    @classmethod
    def build(cls, spark, data_dir, **tables):
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
            )
        return cls(spark, data_dir)

    def rows(self, name):
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def frame(self, name):
        return read_corpus(self.spark, str(self.folder), name)

    def run(self, job, **options):
        return job(self.spark, str(self.folder), **options).collect()

    def sql(self, name):
        with duckdb.connect() as conn:
            for table in SCHEMAS:
                conn.register(table, pq.read_table(self.folder / f"{table}.parquet"))
            return conn.sql(sql.build_statement(name)).fetchall()
