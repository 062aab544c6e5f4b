"""Alignment of two tokenizers: which tokens of the one end where tokens of the other end.

Both vocabularies cut the same bytes, a space and the text. Where tokens of both end at one byte, the
tokens since the last such place form a group, and the two tokens that end there are linked. The
counts of linked id pairs over the whole corpus tell which token of A stands for a token of B, for
example to carry embeddings from one vocabulary to the other.

Inside a task everything is a column: lists of ids are flattened, running sums of token lengths give
the bytes where tokens end, and a hash join on (text, end) links them. Pairs are counted per text, then
per chunk of texts; Spark adds the chunks up. Each chunk then gets back the counts of its own pairs, so
neither a common pair nor the table of all pairs ever has to fit in one task.

Defined results: NULL and empty texts have no tokens, and neither has a text that one of the tokenizers
doesn't give back byte for byte (B reads U+2581 as a space, for example). Repeated rows count as often as
they stand in the table. Strings of special tokens are plain text.

Neither tokenizer joins anything across a single space between two words. So texts are cut there, and a
task tokenizes each different word once. A very long text is aligned in parts that end at such spaces.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.staging import staged
from panelforge.llm.words import text_chunks

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text that are aligned at a time, and how many such pieces share their pair counts.
PIECE_BYTES, PIECES_PER_CHUNK = 1 << 20, 16
#: Different words whose tokens a task remembers. Beyond that it starts afresh.
WORDS_KEPT = 400_000
_SINGLE_SPACE = re.compile(r"(?<=[!-~\w]) (?=[!-~\w])")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 as is, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A tokenizer with the bytes of its tokens by id."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode = encode
        self.tokens = pa.array(tokens, pa.large_binary())
        self.numbers = pa.array([str(i) for i in range(len(tokens))])


@cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level vocabulary of the tokenizers library, reading a space and the text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    letters = _byte_letters()
    names = sorted(model.get_vocab(with_added_tokens=True).items(), key=lambda item: item[1])
    tokens = [b""] * (names[-1][1] + 1)
    for name, i in names:
        tokens[i] = bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode()

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in model.encode_batch([" " + t for t in texts], add_special_tokens=False)]

    return Vocabulary(encode, tokens)


@cache
def pieces(path: str) -> Vocabulary:
    """A sentencepiece vocabulary, which puts the space before the text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        tokens.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), tokens)


class Lexicon:
    """The tokens of words under both vocabularies, each word tokenized once."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.vocabularies = (a, b)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.lists = [pa.array([], pa.large_list(pa.int32()))] * 2

    def tokens(self, words: list[str]) -> list[pa.Array]:
        """For each vocabulary, one list of ids per word. A word is read with the space before it."""
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if len(self.known) + len(new) > WORDS_KEPT:
            self._forget()
            new = list(dict.fromkeys(words))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        made = [pa.array(v.encode(new), pa.large_list(pa.int32())) for v in self.vocabularies]
        self.lists = [pa.concat_arrays(pair) for pair in zip(self.lists, made, strict=True)]
        at = pa.array([self.known[w] for w in words], pa.int64())
        return [pc.take(lists, at) for lists in self.lists]


def _ended(vocabulary: Vocabulary, lists: pa.Array, owner: np.ndarray, wanted: list[bytes]) -> tuple[pa.Table, np.ndarray]:
    """All tokens as rows of text, id and the byte of the text where they end; and which texts they give back."""
    ids = pc.list_flatten(lists)
    text = owner[pc.list_parent_indices(lists).to_numpy()]
    written = pc.take(vocabulary.tokens, ids)
    total = pc.cumulative_sum(pc.binary_length(written)).to_numpy()
    begin = np.concatenate([[0], total])[np.searchsorted(text, np.arange(len(wanted) + 1))]
    data = memoryview(written.buffers()[2] or b"").cast("B")
    same = np.array([data[a:b] == w for a, b, w in zip(begin[:-1], begin[1:], wanted, strict=True)], bool)
    return pa.table({"text": text, "end": total - begin[text], "id": ids}), same


def _link(texts: list[str], lexicon: Lexicon) -> dict:
    """Per text: whether both vocabularies give it back, its tokens, its groups in writing, and its linked pairs."""
    n = len(texts)
    words = [_SINGLE_SPACE.split(t) for t in texts]
    owner = np.repeat(np.arange(n), [len(w) for w in words])
    wanted = [b" " + t.encode() for t in texts]
    lists = lexicon.tokens([w for of_text in words for w in of_text])
    sides = [_ended(v, ids, owner, wanted) for v, ids in zip(lexicon.vocabularies, lists, strict=True)]
    kept = sides[0][1] & sides[1][1] & np.array([bool(t) for t in texts], bool)
    left, right = (
        tokens.filter(pa.array(kept[tokens["text"].to_numpy()])).combine_chunks() for tokens, _ in sides
    )
    left = left.append_column("at_a", pa.array(np.arange(len(left))))
    right = right.append_column("at_b", pa.array(np.arange(len(right))))
    links = left.join(right, ["text", "end"], join_type="inner", right_suffix="_b").sort_by("at_a")

    def listed(vocabulary: Vocabulary, tokens: pa.Table, at: str) -> pa.Array:
        cuts = pa.array(np.concatenate([[0], links[at].to_numpy() + 1]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(cuts, pc.take(vocabulary.numbers, tokens["id"].combine_chunks())), ",")

    groups = pc.binary_join_element_wise(*map(listed, lexicon.vocabularies, (left, right), ("at_a", "at_b")), "|")
    text = links["text"].to_numpy()
    per_text = np.bincount(text, minlength=n)
    cuts = pa.array(np.concatenate([[0], np.cumsum(per_text)]), pa.int32())
    return {
        "kept": kept,
        "n_a": np.bincount(left["text"].to_numpy(), minlength=n),
        "n_b": np.bincount(right["text"].to_numpy(), minlength=n),
        "n_links": per_text,
        "groups": pc.binary_join(pa.ListArray.from_arrays(cuts, groups), ";").to_pylist(),
        "pairs": pa.table({"text": text, "pair": (links["id_b"].to_numpy().astype(np.int64) << 32) | links["id"].to_numpy()}),
    }


def _parts(text: str) -> Iterator[str]:
    """A text in parts of about PIECE_BYTES that end before a single space, which is left out."""
    at = 0
    while space := _SINGLE_SPACE.search(text, at + PIECE_BYTES):
        yield text[at : space.start()]
        at = space.end()
    yield text[at:]


def align(texts: pa.Array, lexicon: Lexicon) -> dict[str, pa.Array]:
    """Per text: tokens and links, the digest of its groups, and its linked pairs with their number."""
    plain = [t or "" for t in texts.to_pylist()]
    n = len(plain)
    if n == 1 and len(plain[0]) > PIECE_BYTES:
        found, digest = {"kept": np.ones(1, bool)}, hashlib.sha256()
        counts = Counter()
        for i, part in enumerate(_parts(plain[0])):
            made = _link([part], lexicon)
            digest.update((";" if i else "").encode() + made["groups"][0].encode())
            found = {k: found.get(k, 0) + made[k] for k in ("n_a", "n_b", "n_links")} | {"kept": found["kept"] & made["kept"]}
            pair, uses = np.unique(made["pairs"]["pair"].to_numpy(), return_counts=True)
            counts.update(dict(zip(pair.tolist(), uses.tolist(), strict=True)))
        if not found["kept"][0]:
            counts.clear()
            found |= {k: np.zeros(1, np.int64) for k in ("n_a", "n_b", "n_links")}
        digests = [digest.hexdigest()]
        counted = pa.table({"text": np.zeros(len(counts), np.int64), "pair": pa.array(counts.keys(), pa.int64()), "count_all": pa.array(counts.values(), pa.int64())})
    else:
        found = _link(plain, lexicon)
        digests = [hashlib.sha256(g.encode()).hexdigest() for g in found["groups"]]
        counted = found["pairs"].group_by(["text", "pair"]).aggregate([([], "count_all")]).sort_by([("text", "ascending"), ("pair", "ascending")])
    cuts = pa.array(np.concatenate([[0], np.cumsum(np.bincount(counted["text"].to_numpy(), minlength=n))]), pa.int32())
    return {
        **{k: pa.array(found[k]) for k in ("n_a", "n_b", "n_links")},
        "groups_sha256": pa.array([d if k else "" for d, k in zip(digests, found["kept"], strict=True)]),
        "pairs": pa.ListArray.from_arrays(cuts, counted["pair"].combine_chunks()),
        "uses": pa.ListArray.from_arrays(cuts, counted["count_all"].combine_chunks().cast(pa.int32())),
    }


def _aligned(docs: DataFrame, byte_level_path: str | None, pieces_path: str | None) -> DataFrame:
    """Every row's key with its alignment, and the chunk of texts that it was handled in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        lexicon = Lexicon(
            byte_level(byte_level_path or os.path.join(folder, BYTE_LEVEL)), pieces(pieces_path or os.path.join(folder, PIECES))
        )
        task = TaskContext.get().partitionId() << 32
        for i, piece in enumerate(text_chunks(batches, limit=PIECE_BYTES)):
            found = align(piece.column("text"), lexicon)
            chunk = pa.array(np.full(piece.num_rows, task + i // PIECES_PER_CHUNK))
            yield pa.RecordBatch.from_arrays([piece.column("key"), chunk, *found.values()], ["key", "chunk", *found])

    kind = docs.schema["key"].dataType.simpleString()
    fields = "n_a long, n_b long, n_links long, groups_sha256 string, pairs array<long>, uses array<int>"
    return docs.mapInArrow(run, f"key {kind}, chunk long, {fields}")


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each chunk in a batch, each once, with their number."""
    for batch in batches:
        rows = pc.list_parent_indices(batch.column("pairs"))
        flat = pa.table(
            {"chunk": pc.take(batch.column("chunk"), rows), "pair": pc.list_flatten(batch.column("pairs")), "uses": pc.list_flatten(batch.column("uses"))}
        )
        counted = flat.group_by(["chunk", "pair"]).aggregate([("uses", "sum")])
        yield from counted.select(["chunk", "pair", "uses_sum"]).rename_columns(["chunk", "pair", "uses"]).to_batches()


def _weigh(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """The texts of one chunk with the corpus counts of their links added up."""
    pairs, uses = (pa.concat_arrays(texts[c].chunks) for c in ("pairs", "uses"))
    flat = pa.table({"row": pc.list_parent_indices(pairs), "pair": pc.list_flatten(pairs), "uses": pc.list_flatten(uses)})
    met = flat.join(counts.select(["pair", "total", "best"]), "pair", join_type="inner")
    row, n = met["row"].to_numpy(), met["uses"].to_numpy().astype(np.int64)
    best, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    np.add.at(best, row, n * met["best"].to_numpy())
    np.add.at(total, row, n * met["total"].to_numpy())
    kept = texts.drop_columns(["chunk", "pairs", "uses"])
    return kept.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair is linked in the corpus (`total`), and whether no other A token leads at its B token (`best`: 1)."""
    totals = aligned.groupBy("pair").agg(F.sum("uses").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))  # at most one row per id of A
    return totals.select("pair", "total", (F.col("total") == most).cast("long").alias("best"))


def align_tokenizers(
    docs: DataFrame, key: str = "doc_id", text: str = "text", byte_level_path: str | None = None, pieces_path: str | None = None
) -> DataFrame:
    """One row per document: `key`, its tokens, groups and links, and how common its links are in all documents.

    The vocabulary files must lie at the same path on every executor; by default they are looked for in
    the folder that TOKENIZER_DIR names there.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    aligned = staged(_aligned(rows, byte_level_path, pieces_path), "token_alignment")
    used = aligned.select("chunk", "pairs", "uses").mapInArrow(_partial_counts, "chunk long, pair long, uses long")
    used = staged(used.groupBy("chunk", "pair").agg(F.sum("uses").alias("uses")), "token_pairs")
    counts = used.select("chunk", "pair").join(pair_counts(used), "pair")
    kind = aligned.schema["key"].dataType.simpleString()
    fields = f"key {kind}, n_a long, n_b long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return aligned.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(_weigh, fields)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alignment of every document's tokens under a byte-level and a sentencepiece vocabulary."""
    found = align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"))
    # each group ends in one link
    return found.select(
        F.col("key").alias("doc_id"), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
