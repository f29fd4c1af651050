"""Token ids of documents in flat binary files that training jobs memory-map.

A folder holds, for every part, ``<name>.ids`` with the token ids of its
documents one after another as little-endian unsigned integers, and
``<name>.docs`` with two 64-bit integers per document: its id and the end of
its tokens, counted from the start of the part. The Parquet table ``parts``
lists the parts in order with the number of tokens before each, so a token's
place in the whole collection is a sum of two numbers.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlens.llm.arrays import raw_texts
from revlens.llm.storage import open_storage
from revlens.llm.word_table import WordTable, portions
from revlens.session import materialize

NO_ID = np.iinfo(np.int64).min  # stands for a null document id
DOCUMENTS_AT_ONCE = 1000
TOGETHER = 64  # words encoded as one text
KNOWN_WORDS = 1 << 20  # encoded words kept by a process; about 200 MB


class WordEncoder:
    """Encodes words with a tokenizers file, many at a time.

    Letters, alone or before a comma or full stop, are known to make one or
    two words of the vocabulary. Such words are encoded as one text, which is
    cut again where tokens end a word; all others are encoded on their own.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.marks_ends = bool(suffix)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def parts(self, word: str) -> int:
        """Words of the vocabulary that this one makes, or 0 where that isn't certain."""
        return 1 if word.isalpha() else 2 * (word[-1] in ",." and word[:-1].isalpha())

    def __call__(self, words: list[bytes]) -> list[list[int]]:
        texts = [word.decode("utf-8", "replace") for word in words]
        if not self.marks_ends:
            return self.ids(texts)
        parts = np.array([self.parts(text) for text in texts], np.int64)
        plain = [text for text, n in zip(texts, parts, strict=True) if n]
        joined = self.ids([" ".join(plain[at : at + TOGETHER]) for at in range(0, len(plain), TOGETHER)])
        flat = list(chain.from_iterable(joined))
        ends = np.flatnonzero(self.ends_word[flat]) + 1 if flat else np.zeros(0, np.int64)
        last = np.cumsum(parts[parts > 0])
        if len(ends) != (last[-1] if len(last) else 0):  # letters that the tokenizer rewrites
            return self.ids(texts)
        cuts = [0, *ends[last - 1].tolist()]
        together = (flat[a:b] for a, b in pairwise(cuts))
        alone = iter(self.ids([text for text, n in zip(texts, parts, strict=True) if not n]))
        return [next(together if n else alone) for n in parts]


@lru_cache(maxsize=2)
def word_ids(tokenizer_path: str) -> WordTable:
    """The process's table of words encoded by a tokenizers file."""
    return WordTable(WordEncoder(tokenizer_path), KNOWN_WORDS)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode documents in ascending id order into a new folder on shared storage.

    ``end_id`` closes every document, so null and empty texts are stored as one
    token. Null ids come first and repeated rows are all kept. Ids take 16 bits
    when the vocabulary allows it, else 32. The tokenizer must drop white space,
    as word-based vocabularies do; every distinct word is then encoded once.

    A task writes files with names of its own and reports them when done. Only
    reported files are listed, so lost or repeated tasks leave no trace.
    """
    largest = max(end_id, Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1)
    dtype = "<u2" if largest < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_storage(folder)
        files.create_dir(path)
        table = word_ids(tokenizer_path)
        name, documents, tokens = uuid.uuid4().hex, 0, 0
        with files.open_output_stream(f"{path}/{name}.ids") as ids, files.open_output_stream(f"{path}/{name}.docs") as ends:
            for batch in batches:
                for rows in portions(list(zip(batch["id"].to_pylist(), raw_texts(batch["text"]), strict=True))):
                    found, bounds = table.ids([text.split() for _, text in rows])
                    ids.write(np.insert(found, bounds[1:], end_id).astype(dtype).tobytes())
                    documents += len(rows)
                    places = tokens + bounds[1:] + np.arange(1, len(rows) + 1)
                    tokens = int(places[-1])
                    numbers = np.array([NO_ID if doc_id is None else doc_id for doc_id, _ in rows])
                    ends.write(np.column_stack([numbers, places]).astype("<i8").tobytes())
        if documents:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "documents": documents, "tokens": tokens}])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    parts = materialize(ordered.mapInArrow(write, "part long, name string, documents long, tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    based = parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).withColumn("dtype", F.lit(dtype))
    based.coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32 and its ids.

    ``start`` counts the tokens of all documents before it. ``ids_crc32`` is
    the checksum of its ids as little-endian 32-bit integers. Leave ``ids`` out
    where only places and checksums are needed.
    """
    parts = spark.read.parquet(f"{folder}/parts")
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * with_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_storage(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_file(f"{path}/{part['name']}.docs") as source:
                table = np.frombuffer(source.read_buffer(), "<i8").reshape(-1, 2)
            starts = np.concatenate([[0], table[:-1, 1]])
            width = int(part["dtype"][-1])
            with files.open_input_file(f"{path}/{part['name']}.ids") as source:
                for at in range(0, len(table), DOCUMENTS_AT_ONCE):
                    some = slice(at, at + DOCUMENTS_AT_ONCE)
                    rows = []
                    for (doc_id, end), start in zip(table[some].tolist(), starts[some].tolist(), strict=True):
                        source.seek(start * width)
                        ids = np.frombuffer(source.read_buffer((end - start) * width), part["dtype"]).astype("<u4")
                        row = (None if doc_id == NO_ID else doc_id, part["base"] + start, end - start, zlib.crc32(ids))
                        rows.append(row + (ids.astype(np.int32),) * with_ids)
                    columns = zip(*rows, strict=True)
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema)

    types = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return parts.repartition(max(1, parts.count())).mapInArrow(read, types)
