"""A gated recurrent language model that scores whole documents.

Words are counted over all training documents. The commonest form a short list in equal classes; the
network predicts the class of the next word from its state, then the word within the class. All
other words are one entry of the list and are told apart by their counts. Output biases start at the
counted frequencies, so training begins at the unigram model. Every task trains a replica by
truncated backpropagation on its share of the documents, and the replicas are averaged weighted by
their words. When scoring, the state is carried from the first word of a document to its end.

Defined results: NULL and empty texts have one token, the end. Repeated rows get equal results. Rows
without an id are learned from. Without any training document all words are equally unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.frames import remainder
from panelforge.llm.staging import staged
from panelforge.llm.words import CHUNK_BYTES, split_words, text_chunks

CLASSES, PER_CLASS = 32, 48
SHORT_LIST = CLASSES * PER_CLASS
#: Words whose counts every task holds; counts of rarer ones are joined.
COMMON = 1 << 16
EMBEDDING, STATE = 16, 24
#: The training documents are dealt over so many rounds; the replicas are averaged after each.
ROUNDS = 4
#: Tasks that add the replicas up; so many sums reach the driver.
AVERAGED_IN = 16
STEPS, LANES, RATE = 12, 192, 0.01
SCORING_LANES, SCORED_AT_ONCE = 512, 1 << 14
END, OTHER = 0, 1
_END_HASH = np.uint64(0x656E64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Vocabulary:
    """Counts of the common words by sorted hash, and each one's entry in the short list."""

    hashes: np.ndarray
    counts: np.ndarray
    entries: np.ndarray
    tokens: int
    distinct: int

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not common) and short-list entry of every word."""
        if not len(self.hashes):
            return np.full(len(words), -1), np.full(len(words), OTHER)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        known = self.hashes[at] == words
        return np.where(known, self.counts[at], -1), np.where(known, self.entries[at], OTHER)


class Network:
    """Weights of the recurrent network; a step maps states and entries to the next states."""

    def __init__(self, frequencies: np.ndarray):
        draw = np.random.Generator(np.random.PCG64(1))
        shares = (frequencies + 0.5).reshape(CLASSES, PER_CLASS)
        normal = lambda *size: draw.normal(0, 0.1, size).astype(np.float32)
        self.weights = {
            "embed": normal(SHORT_LIST, EMBEDDING), "input": normal(EMBEDDING, 3 * STATE), "gates": np.zeros(3 * STATE, np.float32),
            "state": normal(STATE, 3 * STATE), "to_class": np.zeros((STATE, CLASSES), np.float32), "class_bias": np.log(shares.sum(1) / shares.sum()).astype(np.float32),
            "to_word": np.zeros((CLASSES, STATE, PER_CLASS), np.float32), "word_bias": np.log(shares / shares.sum(1, keepdims=True)).astype(np.float32),
        }

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = flat[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def run(self, entries: np.ndarray, fresh: np.ndarray, state: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """States after each step (steps x lanes x STATE); fresh marks where a document begins."""
        w, n = self.weights, STATE
        table = w["embed"] @ w["input"] + w["gates"]
        out = np.empty((*entries.shape, n), np.float32)
        if keep is not None:
            keep |= {k: np.empty_like(out) for k in ("before", "h_new", "update", "reset", "new")}
        for t in range(len(entries)):
            before = np.where(fresh[t][:, None], np.float32(0), state) if fresh[t].any() else state
            x, h = table[entries[t]], before @ w["state"]
            gates = _sigmoid(x[:, : 2 * n] + h[:, : 2 * n])
            update, reset, h_new = gates[:, :n], gates[:, n:], h[:, 2 * n :]
            new = reset * h_new
            new += x[:, 2 * n :]
            np.tanh(new, out=new)
            state = np.subtract(before, new, out=out[t])
            state *= update
            state += new
            if keep is not None:
                keep["before"][t], keep["h_new"][t], keep["update"][t], keep["reset"][t], keep["new"][t] = before, h_new, update, reset, new
        return out

    def losses(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural-log probability of each target after its state, and with grads the slope by state."""
        w, kind = self.weights, targets // PER_CLASS
        # sorted by class, the rows of a class are a slice; by column, numpy adds up fastest
        order = np.argsort(kind.astype(np.uint8), kind="stable")
        kind, word, own = kind[order], (targets % PER_CLASS)[order], states[order]
        columns, at = np.ascontiguousarray(own.T), np.arange(len(targets))
        score = np.zeros(len(targets), np.float32)
        slope = np.zeros_like(columns) if grads is not None else None

        def choose(rows: slice, chosen: np.ndarray, weights: str, bias: str, of: int | tuple) -> None:
            """Add the score of one choice for some rows."""
            out, here = w[weights][of], at[: len(chosen)]
            odds = out.T @ columns[:, rows]
            odds += w[bias][of][:, None]
            odds -= odds.max(0)
            score[rows] += odds[chosen, here]
            np.exp(odds, out=odds)
            total = odds.sum(0)
            score[rows] -= np.log(total)
            if grads is not None:
                odds /= total
                odds[chosen, here] -= 1
                grads[weights][of], grads[bias][of] = (odds @ own[rows]).T, odds.sum(1)
                slope[:, rows] += out @ odds

        choose(slice(None), kind, "to_class", "class_bias", ())
        cuts = np.searchsorted(kind, np.arange(CLASSES + 1))
        for c in range(CLASSES):
            if cuts[c] < cuts[c + 1]:
                rows = slice(cuts[c], cuts[c + 1])
                choose(rows, word[rows], "to_word", "word_bias", c)
        back = np.empty_like(order)
        back[order] = at
        return score[back], None if slope is None else slope.T[back]

    def gradient(self, inputs: np.ndarray, fresh: np.ndarray, targets: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Slopes of the mean loss over one window of steps, and the state to carry on with."""
        w, n, kept = self.weights, STATE, {}
        states = self.run(inputs, fresh, state, kept)
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        by_state = np.zeros_like(states)
        by_state[real] = self.losses(states[real], targets[real], grads)[1]
        before, h_new, update, reset, new = kept.values()
        # what a step's slope is multiplied by, for all steps at once
        to_new, to_update, to_reset = (1 - update) * (1 - new * new), (before - new) * update * (1 - update), h_new * reset * (1 - reset)
        by_h, by_new, back = np.empty((*inputs.shape, 3 * n), np.float32), np.empty_like(states), np.zeros_like(state)
        for t in range(len(inputs) - 1, -1, -1):
            d = by_state[t] + back
            np.multiply(d, to_new[t], out=by_new[t])
            np.multiply(d, to_update[t], out=by_h[t, :, :n])
            np.multiply(by_new[t], to_reset[t], out=by_h[t, :, n : 2 * n])
            np.multiply(by_new[t], reset[t], out=by_h[t, :, 2 * n :])
            d *= update[t]
            d += by_h[t] @ w["state"].T
            back = d * ~fresh[t][:, None] if fresh[t].any() else d
        by_input = by_h.reshape(-1, 3 * n)
        grads["state"] = before.reshape(-1, n).T @ by_input
        by_input[:, 2 * n :] = by_new.reshape(-1, n)  # the rest is alike
        seen = inputs.ravel()
        order = np.argsort(seen.astype(np.uint16), kind="stable")
        begins = np.flatnonzero(np.diff(seen[order], prepend=-1))
        grads["gates"], grads["input"] = by_input.sum(0), w["embed"][seen].T @ by_input
        grads["embed"][seen[order[begins]]] = np.add.reduceat((by_input @ w["input"].T)[order], begins, axis=0)
        scale = 1 / max(1, int(real.sum()))
        return {k: g * scale for k, g in grads.items()}, states[-1]


def lanes(entries: np.ndarray, first: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Documents laid end to end in lanes: inputs, targets, fresh, real and each target's place in entries."""
    lengths = np.diff(first)
    width = int(max(1, min(most, len(entries) // max(1, lengths.max()) + 1)))
    ends = np.zeros(width, np.int64)
    place = np.empty(len(entries), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        lane = int(ends.argmin())
        place[first[i] : first[i + 1]] = (ends[lane] + np.arange(lengths[i])) * width + lane
        ends[lane] += lengths[i]
    shape = (int(ends.max()), width)
    inputs, targets = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    fresh, real = np.ones(shape, bool), np.zeros(shape, bool)
    before = np.concatenate([[END], entries[:-1]])  # a document's first word follows the end of another
    targets.ravel()[place], inputs.ravel()[place], fresh.ravel()[place], real.ravel()[place] = entries, before, False, True
    fresh.ravel()[place[first[:-1]]] = True
    return inputs, targets, fresh, real, place


def streams(entries: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """For training, all documents end to end and cut into lanes of one length: inputs, targets, fresh and real.

    A document that is cut goes on in the next lane from a fresh state.
    """
    steps = -(-len(entries) // width)
    pad = steps * width - len(entries)
    begins = np.zeros(len(entries) + pad, bool)
    begins[first[:-1]] = True
    begins[::steps] = True
    inputs = np.concatenate([[END], entries[:-1], np.full(pad, END)])  # a document's first word follows the end of another
    lay = lambda values: np.ascontiguousarray(values.reshape(width, steps).T)
    return lay(inputs), lay(np.append(entries, np.full(pad, END))), lay(begins), lay(np.arange(len(inputs)) < len(entries))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, an end after each, and where those of each text begin."""
    words = split_words(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], _END_HASH)
    tokens[np.arange(len(words.hashes)) + words.owner] = words.hashes
    return tokens, first


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, the end of each included; words are 64-bit hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words, n = np.unique(_tokens(chunk["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return staged(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")


def vocabulary(counts: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The common words, and how often each short-list entry stands in the training documents."""
    end = int(_END_HASH)
    total = counts.agg(F.sum("n"), F.count("*"), F.max(F.when(F.col("word") == end, F.col("n")))).first()
    top = counts.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    hashes, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    entries = np.full(len(hashes), OTHER)
    listed = min(len(hashes), SHORT_LIST - 2)
    entries[:listed] = np.arange(2, listed + 2)
    frequencies = np.zeros(SHORT_LIST)
    frequencies[2 : listed + 2] = n[:listed]
    frequencies[END], frequencies[OTHER] = total[2] or 0, (total[0] or 0) - (total[2] or 0) - n[:listed].sum()
    hashes, n, entries = np.append(hashes, _END_HASH), np.append(n, total[2] or 0), np.append(entries, END)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], entries[order], total[0] or 0, total[1]), frequencies


def _weights_row(weights: np.ndarray, seen: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([seen], pa.int64())], ["weights", "seen"])


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the replicas in a partition, one at a time."""
    total, seen = 0.0, 0
    for batch in batches:
        for weights, n in zip(batch["weights"], batch["seen"].to_pylist(), strict=True):
            total, seen = total + np.frombuffer(weights.as_buffer()), seen + n
    if seen:
        yield _weights_row(total, seen)


def train(docs: DataFrame, known: Vocabulary, frequencies: np.ndarray) -> Network:
    """Average the replicas that the tasks train, ROUNDS times; each document is learned from in one round."""
    network = Network(frequencies)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    for turn in range(ROUNDS):
        start = network.flat()

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, seen, step = Network(frequencies), 0, 0
            own.load(start)
            mean, square = ({k: np.zeros_like(w) for k, w in own.weights.items()} for _ in range(2))
            for chunk in text_chunks(batches):
                tokens, first = _tokens(chunk["text"])
                inputs, targets, fresh, real = streams(shared.value.look_up(tokens)[1], first, LANES)
                state = np.zeros((inputs.shape[1], STATE), np.float32)
                for at in range(0, len(inputs), STEPS):
                    window = slice(at, at + STEPS)
                    grads, state = own.gradient(inputs[window], fresh[window], targets[window], real[window], state)
                    step += 1
                    for k, g in grads.items():  # Adam
                        mean[k] += 0.1 * (g - mean[k])
                        square[k] += 0.01 * (g * g - square[k])
                        own.weights[k] -= RATE / (1 - 0.9**step) * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-5)
                seen += len(tokens)
            if seen:
                yield _weights_row(own.flat() * np.float64(seen), seen)

        some = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        replicas = some.mapInArrow(learn, "weights binary, seen long").repartition(AVERAGED_IN)
        sums = [(np.frombuffer(r.weights), r.seen) for r in replicas.mapInArrow(_added_up, "weights binary, seen long").collect()]
        if sums:
            network.load(sum(w for w, _ in sums) / sum(n for _, n in sums))
    return network


def score_documents(docs: DataFrame, counts: DataFrame, known: Vocabulary, network: Network, frequencies: np.ndarray) -> DataFrame:
    """Per row doc_id, n_tokens, n_known, base_score and score, both log10 probabilities of the text."""
    shared = docs.sparkSession.sparkContext.broadcast((known, network))
    others = np.log10(frequencies[OTHER] + max(0, known.distinct - SHORT_LIST + 2) + 1)
    per_token = np.log10(known.tokens + known.distinct + 1)
    names = ["doc_id", "text_key", "word", "times", "rows", "n_tokens", "n_known", "base", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, network = shared.value
        # a long document fills one lane, so larger chunks give each step more lanes
        for chunk in text_chunks(batches, limit=2 * CHUNK_BYTES):
            # hashing takes many times a text's size, so it goes in smaller steps
            parts = [_tokens(part["text"]) for part in text_chunks([chunk], limit=CHUNK_BYTES // 4)]
            tokens = np.concatenate([t for t, _ in parts])
            first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in parts]))])
            count, entries = known.look_up(tokens)
            inputs, targets, fresh, _, place = lanes(entries, first, SCORING_LANES)
            state, odds = np.zeros((inputs.shape[1], STATE), np.float32), []
            steps = max(1, SCORED_AT_ONCE // inputs.shape[1])
            for at in range(0, len(inputs), steps):
                states = network.run(inputs[at : at + steps], fresh[at : at + steps], state)
                state = states[-1]
                odds.append(network.losses(states.reshape(-1, STATE), targets[at : at + steps].ravel())[0])
            by_network = np.concatenate(odds)[place].astype(np.float64) / np.log(10)
            common = count >= 0
            own = np.where(common, np.log10(np.maximum(count, 0) + 1), 0.0)
            by_network += np.where(entries == OTHER, own - others, 0.0)
            add = lambda values: np.add.reduceat(values, first[:-1])
            length = np.diff(first)
            owner = np.repeat(np.arange(len(length)), length)[~common]
            # rarer words leave the task once per document with their number, to be joined to their counts
            rare = tokens[~common]
            order = np.lexsort((rare, owner))
            owner, rare = owner[order], rare[order]
            new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (rare[1:] != rare[:-1])])) if len(rare) else np.empty(0, np.int64)
            rows, n = np.concatenate([np.arange(len(length)), owner[new]]), len(length)
            keys = chunk["text_key"].to_numpy()
            zeros = np.zeros(len(new), np.int64)
            columns = [
                np.concatenate([keys, rare[new].view(np.int64)]), np.concatenate([np.zeros(n, np.int64), np.diff(np.append(new, len(rare)))]), np.concatenate([np.ones(n, np.int64), zeros]),
                np.concatenate([length, zeros]), np.concatenate([add((count > 0).astype(np.int64)), zeros]), np.concatenate([add(own) - length * per_token, zeros]), np.concatenate([add(by_network), zeros]),
            ]
            yield pa.RecordBatch.from_arrays([chunk["doc_id"].take(pa.array(rows)), pa.array(keys[rows]), *map(pa.array, columns)], names)

    source = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    parts = source.mapInArrow(score, f"doc_id {key}, text_key long, word long, times long, rows long, n_tokens long, n_known long, base double, score double")
    met = parts.join(counts, "word", "left")
    found = F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)
    logs = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)
    sums = met.groupBy("doc_id", "text_key").agg(
        F.sum("rows").alias("rows"), F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + F.sum(found)).alias("n_known"), (F.sum("base") + F.sum(logs)).alias("base_score"), (F.sum("score") + F.sum(logs)).alias("score")
    )
    # rows alike in id and text were summed together; each gets its share back
    each = sums.select("*", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy"))
    share = lambda name: F.col(name) / F.col("rows")
    return each.select("doc_id", share("n_tokens").cast("long").alias("n_tokens"), share("n_known").cast("long").alias("n_known"), share("base_score").alias("base_score"), share("score").alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the unigram and the recurrent model.

    Both learn from the documents outside the held-out seventh.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    held_out = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False))
    training = docs.where(~held_out)
    counts = count_words(training)
    known, frequencies = vocabulary(counts)
    scored = score_documents(docs, counts, known, train(training, known, frequencies), frequencies)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(int(known.tokens)).cast("long").alias("train_tokens"), "base_score", "score")
