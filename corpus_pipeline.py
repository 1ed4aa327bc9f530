"""Prepares a corpus of documents for training, stage by stage.

Each stage takes what the one before it kept, and its result is stored before the next one
starts, so a lost executor costs a part of one stage at most.  All stages but the last
return the columns of ``documents``:

1. documents that read as toxic go;
2. of each group of near duplicates, the document with the smallest id stays;
3. passages that also occur earlier are cut from the texts;
4. documents that contain an item of the benchmark go;
5. the texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashcast.llm.common import read_table, stored
from cashcast.llm.decontamination import drop_contaminated
from cashcast.llm.repeated_passages import drop_repeated_passages
from cashcast.llm.sentencepiece_codec import tokenize
from cashcast.llm.simhash import keep_one_per_group
from cashcast.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_per_group),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of every document that the stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
