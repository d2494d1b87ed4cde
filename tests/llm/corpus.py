"""Small test corpora. All texts and languages are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "ka": "ka ri mo tu ne shi ya ko mi ra su no".split(),
    "lu": "lë ön ber gen dorf stä wal ück heim tz el an".split(),
    "vo": "вo ла ми ро де ни ска ту же ко бр ст".split(),
    "qi": "qxi zwy jhu pf vv xo fyq cj wuz gq".split(),
}

# Texts that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's  DON'T we'll\t\tthey've 'd ''s",
    "ends in spaces   ",
    "   starts with them\r\n\r\nand\x0b\x0c\x1c\x1f\x85 controls\x00\x7f",
    "no break  　wide  line   x ​ y",
    "汉字とかな、한글。 ١٢٣ ½ Ⅷ 3.14159 1,000",
    "é ́ É İstanbul ΟΔΟΣ Straße ÿ × ÷ 👩‍👩‍👧 𠮷",
    "<|endoftext|> x<|startoftext|>y",
]


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = SYLLABLES[language]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    words = (
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def create_partitioned_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema).repartition(3)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's list index as its ``doc_id``."""
    return create_partitioned_df(spark, list(enumerate(texts)))
