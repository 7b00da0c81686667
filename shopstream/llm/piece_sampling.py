"""SentencePiece encoding by sampling segmentations without replacement, and decoding.

The pieces of a vocabulary span a lattice over a text.  Every segmentation has a
probability, the product of its pieces' weights.  Adding Gumbel noise to the log
probabilities of all segmentations and taking the k largest draws k distinct ones
without replacement.  The search finds them without listing the others: a state
stands for all segmentations that share a beginning, its priority is the largest
noisy value among them, drawn exactly from the noise of its total mass, and the
best state is expanded first.  Expanding one fixes its best segmentation and
leaves a new state for every place where another may depart from it.

No piece crosses the start of a word, so masses are computed once per distinct
word and the search runs over whole texts of any length.  Texts without spaces
are one long word: its stretches are computed side by side, each with what the
next one gave before, until nothing changes.  The noise depends only
on the text's key and the place in the text: however documents are partitioned,
they get the same samples.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.words import TextSlice, mix64, text_slices

SAMPLES = 2
SLICE_BYTES = 1 << 19
#: Longer words are worked on in stretches of about this many bytes, side by side.  Longer than any piece.
STRETCH_BYTES = 512
#: Stretches are worked on again while what they lead to still changes by more than this.
SETTLED = 1e-9
#: Words with more pieces than this are walked by looking up the choice made in advance for every place.
STEPS = 64
#: Flattens the weights that are made from merge ranks, which say nothing on how the first merges compare.
RANK_OFFSET = 100.0
#: Smoothing: segmentations are drawn by their probability to this power.  At 1 nearly every sample is the likeliest one.
SMOOTHING = 0.5


class Vocabulary(NamedTuple):
    """Pieces as bytes with a plain space for the word mark, their log weights, and the piece of every single byte."""

    pieces: list[bytes]
    weights: list[float]
    byte_ids: list[int]


def default_model() -> str:
    """The 32k model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(model_file: str, smoothing: float = SMOOTHING) -> Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    Control pieces never stand for text and are left without bytes.  Merge ranks
    (of BPE models) become weights that fall with the rank, as word frequencies do.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    pieces = [b"" if s else model.id_to_piece(i).replace("▁", " ").encode() for i, s in zip(ids, special)]
    scores = [model.get_score(i) for i in ids]
    own = [s for s, p in zip(scores, pieces) if p]
    if all(s == int(s) for s in own):
        top = max(own)
        scores = [-math.log(top - s + RANK_OFFSET) if p else 0.0 for s, p in zip(scores, pieces)]
    least = min(s for s, p in zip(scores, pieces) if p)
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    for b, i in enumerate(byte_ids):
        pieces[i], scores[i] = bytes([b]), least
    total = math.log(sum(math.exp(s) for s, p in zip(scores, pieces) if p))
    return Vocabulary(pieces, [smoothing * (s - total) for s in scores], byte_ids)


class _Trie:
    """Transitions over bytes, and the piece that ends at each node (-1: none)."""

    def __init__(self, vocabulary: Vocabulary):
        children, ends = [{}], [-1]
        of_bytes = set(vocabulary.byte_ids)
        for i, piece in enumerate(vocabulary.pieces):
            if not piece or i in of_bytes:
                continue
            node = 0
            for b in piece:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][b]
            ends[node] = i
        self.next = np.zeros((len(children), 256), np.int32)
        for node, of in enumerate(children):
            self.next[node, list(of)] = list(of.values())
        self.ends = np.array(ends, np.int32)
        self.weights = np.array(vocabulary.weights)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.sizes = np.array([len(p) for p in vocabulary.pieces], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.bytes = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)


_tries: dict[int, _Trie] = {}


def _trie(vocabulary: Vocabulary) -> _Trie:
    """The vocabulary's trie, made once per worker."""
    key = zlib.crc32(b"\0".join(vocabulary.pieces)) ^ hash(tuple(vocabulary.weights))
    if key not in _tries:
        _tries.clear()
        _tries[key] = _Trie(vocabulary)
    return _tries[key]


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start, start + 1, ... (length of them) for every pair, one after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


class _Lattice:
    """The pieces that fit the distinct words of a slice, as edges from place to place.

    ``first`` and ``last`` bound the edges that leave a place; each has the piece,
    its length, the place it leads to (-1: end of the word) and its probability
    given the place, in ``log`` and summed up in ``total``.
    """

    def __init__(self, trie: _Trie, s: TextSlice):
        data = s.data
        space, line = data == 32, data == 10
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[:-1] = line | (space & ~np.concatenate([[False], space[:-1]]))
        begins[1:] |= line
        begins[s.offsets] = True
        self.word_start = np.flatnonzero(begins[:-1])
        word_end = np.append(self.word_start[1:], len(data))
        self.first_word = np.searchsorted(self.word_start, s.offsets)
        _, at, which = np.unique(s.hashes(self.word_start, word_end), return_index=True, return_inverse=True)
        length = (word_end - self.word_start)[at]
        text = data[ranges(self.word_start[at], length)]
        ends = np.cumsum(length)
        self.word_place = (ends - length)[which]
        end = np.repeat(ends, length)

        whole = (text & 0xC0) != 0x80
        whole[ends - length] = True
        place = np.flatnonzero(whole)
        following = np.append(place[1:], len(text))
        here, node, depth = place, np.zeros(len(place), np.int32), 0
        alone = np.zeros(len(text), dtype=bool)  # characters that are pieces themselves
        char_size = np.zeros(len(text), np.int64)
        char_size[place] = following - place
        source, size, piece = [], [], []
        while len(here):
            node = trie.next[node, text[here + depth]]
            depth += 1
            found = trie.ends[node]
            hit = found >= 0
            source.append(here[hit])
            size.append(np.full(len(source[-1]), depth))
            piece.append(found[hit])
            alone[source[-1][char_size[source[-1]] == depth]] = True
            on = (node > 0) & (here + depth < end[here])
            here, node = here[on], node[on]
        missing = np.flatnonzero(whole & ~alone)
        missing = ranges(missing, char_size[missing])
        # Long pieces first: they are the likeliest.
        source, size = np.concatenate([*source[::-1], missing]), np.concatenate([*size[::-1], np.ones(len(missing), np.int64)])
        piece = np.concatenate([*piece[::-1], trie.byte_ids[text[missing]]])

        self.end = end
        stretch_end, stretch_start = self._stretches(whole, end)
        left = stretch_end[source] - source
        order = np.argsort(left * (len(text) + 1) + source, kind="stable")
        self.source, self.size, self.piece, left = source[order], size[order].astype(np.int32), piece[order], left[order]
        target = self.source + self.size
        self.target = np.where(target == end[self.source], -1, target).astype(np.int32)
        log = trie.weights[self.piece]
        opens = np.flatnonzero(np.diff(self.source, prepend=-1))
        closes = np.append(opens[1:], len(log))

        # Places beyond a stretch get entries of their own after those of the text, relative to where the next stretch begins.
        crossing = np.flatnonzero((self.target >= 0) & (self.target >= stretch_end[self.source]))
        beyond, slot = np.unique(self.target[crossing], return_inverse=True)
        leads_to = self.target.copy()
        leads_to[crossing] = len(text) + slot
        mass = np.zeros(len(text) + len(beyond) + 1)  # its last entry, for the end of a word, stays 0
        rows = np.arange(len(opens))
        while len(rows):
            self._add_masses(mass, log, leads_to, left, opens[rows], closes[rows])
            now = mass[beyond] - mass[stretch_start[beyond]]
            changed = np.abs(now - mass[len(text) : -1]) > SETTLED
            mass[len(text) + np.flatnonzero(changed)] = now[changed]
            again = np.zeros(len(text) + 1, dtype=bool)
            again[stretch_end[self.source[crossing[changed[slot]]]]] = True
            rows = np.flatnonzero(again[stretch_end[self.source[opens]]])
        log = (log + mass[leads_to]) - mass[self.source]  # exactly 0 where nothing else fits
        self.log = np.minimum(log, 0.0)
        self.total = np.cumsum(np.exp(self.log))
        self.first, self.last = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        self.first[self.source[opens]], self.last[self.source[opens]] = opens, closes

    @staticmethod
    def _stretches(whole: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every place the end of its stretch, and where its stretch begins.  Stretches begin with a character."""
        place = np.arange(len(end))
        word = np.diff(end, prepend=-1) != 0
        start = np.maximum.accumulate(np.where(word, place, 0))
        number = (place - start) // STRETCH_BYTES
        number = number[np.maximum.accumulate(np.where(whole, place, 0))]  # no character is parted
        begins = np.flatnonzero(word | (np.diff(number, prepend=-1) != 0))
        lengths = np.diff(np.append(begins, len(end)))
        return np.repeat(begins + lengths, lengths), np.repeat(begins, lengths)

    def _add_masses(self, mass: np.ndarray, log: np.ndarray, leads_to: np.ndarray, left: np.ndarray, opens: np.ndarray, closes: np.ndarray) -> None:
        """Sums up what leaves each place, from the ends of the stretches backwards; place i has the edges from opens[i] to closes[i]."""
        counts = closes - opens
        edges = ranges(opens, counts)
        log, leads_to, bounds = log[edges], leads_to[edges], np.concatenate([[0], np.cumsum(counts)])
        source = self.source[opens]
        steps = np.flatnonzero(np.diff(left[opens], prepend=-1, append=-1))
        for a, b in zip(steps[:-1], steps[1:]):
            part = slice(bounds[a], bounds[b])
            values = log[part] + mass[leads_to[part]]
            starts = bounds[a:b] - bounds[a]
            top = np.maximum.reduceat(values, starts)
            mass[source[a:b]] = top + np.log(np.add.reduceat(np.exp(values - np.repeat(top, counts[a:b])), starts))

    def draw(self, place: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """An edge leaving each place, by its probability."""
        edge, last = self.first[place], self.last[place] - 1
        base = np.where(edge > 0, self.total[edge - 1], 0.0)
        wanted = base + chance * (self.total[last] - base)
        rows = np.flatnonzero((edge < last) & (self.total[edge] <= wanted))
        while len(rows):
            edge[rows] += 1
            on = edge[rows]
            rows = rows[(on < last[rows]) & (self.total[on] <= wanted[rows])]
        return edge

    def walk(self, place: np.ndarray, at: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random edges from each place to the end of its word, one word after the other, and how many each took."""
        counts, steps = np.zeros(len(place), np.int64), []
        rows = np.arange(len(place))
        while len(rows) and len(steps) < STEPS:
            edge = self.draw(place, _uniform(seed + at.astype(np.uint64) * _PLACE))
            steps.append((rows, edge))
            counts[rows] += 1
            on = self.target[edge] >= 0
            rows, place, at, seed = rows[on], self.target[edge][on], (at + self.size[edge])[on], seed[on]
        long_rows, paths = rows, self._long_paths(place, at, seed)
        counts[long_rows] += np.array([len(path) for path in paths], np.int64)
        edges, start = np.empty(int(counts.sum()), np.int64), np.cumsum(counts) - counts
        for step, (rows, edge) in enumerate(steps):
            edges[start[rows] + step] = edge
        for row, path in zip(long_rows, paths):
            edges[start[row] + STEPS : start[row] + counts[row]] = path
        return edges, counts

    def _long_paths(self, place: np.ndarray, at: np.ndarray, seed: np.ndarray) -> list[np.ndarray]:
        """The edges that ``walk`` takes from each place on.  Chance depends on the place alone, so all places choose at once."""
        paths = []
        for here, position, own in zip(place, at, seed):
            places = np.arange(here, self.end[here])
            edge = np.full(len(places), -1)
            used = np.flatnonzero(self.last[places] > self.first[places])
            edge[used] = self.draw(places[used], _uniform(own + (position + used).astype(np.uint64) * _PLACE))
            following, path, i = (np.arange(len(places)) + self.size[edge]).tolist(), [], 0
            while i < len(places):
                path.append(i)
                i = following[i]
            paths.append(edge[path])
        return paths


_PLACE, _ROUND, _NOISE = np.uint64(0x9E3779B97F4A7C15), 0xD1B54A32D192ED03, np.uint64(0x8CB92BA72F3D8DD7)


def _uniform(x: np.ndarray, bits: int = 52) -> np.ndarray:
    """Random numbers strictly between 0 and 1 that depend on x alone."""
    return ((mix64(x) >> np.uint64(64 - bits)).astype(np.float64) + 0.5) * 2.0**-bits


#: Noise never exceeds this, as it is drawn from 32 bits.  States whose beginning has a log probability of
#: under -HORIZON can then hardly ever be among the best; the search looks at them only where one might.
MOST_NOISE = 23.0
HORIZON = 48.0


class Sample(NamedTuple):
    """The n-th segmentation of every text of a slice: pieces (text i from offsets[i]), log probability, noisy value (-inf: none left)."""

    pieces: np.ndarray
    offsets: np.ndarray
    log_probability: np.ndarray
    value: np.ndarray


def sample_slice(s: TextSlice, seeds: np.ndarray, trie: _Trie, samples: int) -> tuple[list[Sample], np.ndarray]:
    """Up to ``samples`` distinct segmentations of every text, best noisy value first, and the value of the next one."""
    lattice = _Lattice(trie, s)
    found, next_value, left_out = _search(s, seeds, lattice, samples, HORIZON)
    if ((left_out > -np.inf) & (next_value <= MOST_NOISE + left_out)).any():  # a state further on might have come before these
        found, next_value, _ = _search(s, seeds, lattice, samples, math.inf)
    return found, next_value


def _search(s: TextSlice, seeds: np.ndarray, lattice: _Lattice, samples: int, horizon: float) -> tuple[list[Sample], np.ndarray, np.ndarray]:
    """The search of ``sample_slice`` among states whose beginning has a log probability of -horizon or more.

    Returns also that limit for every text in which it left any out.
    """
    n = len(s)
    left_out = np.full(n, -np.inf)
    agenda = np.full((n, samples * samples), -np.inf)
    origin = np.zeros((n, samples * samples, 2), np.int64)  # the sample a state departs from, and at which of its pieces
    paths: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
    departed: list[dict[int, tuple[int, set[int], float]]] = []
    results = []
    text_of_word = np.repeat(np.arange(n), np.diff(lattice.first_word))
    for turn in range(samples):
        seed = mix64(seeds + np.uint64(_ROUND * (turn + 1) % (1 << 64)))
        from_piece, kept = np.zeros(n, np.int64), {}
        if turn == 0:
            value = -np.log(-np.log(_uniform(seed)))
            at = lattice.word_start - s.offsets[text_of_word]
            edges, counts = lattice.walk(lattice.word_place, at, seed[text_of_word])
            lengths = np.bincount(text_of_word, counts, n).astype(np.int64)
        else:
            best = agenda.argmax(axis=1)
            value = agenda[np.arange(n), best]
            agenda[np.arange(n), best] = -np.inf
            going = np.flatnonzero(value > -np.inf)
            chance = _uniform(seed ^ _NOISE)
            heads, place, position = [], np.full(len(going), -1), np.zeros(len(going), np.int64)
            for k, i in enumerate(going):
                parent, t = origin[i, best[i]]
                old, offsets, starts, bounds = paths[parent]
                edge = int(old[offsets[i] + t])
                before = departed[parent].get(int(i))
                without = before[1] if before is not None and before[0] == t else {edge}
                a, b = lattice.first[lattice.source[edge]], lattice.last[lattice.source[edge]]
                odds = np.exp(lattice.log[a:b])
                odds[[e - a for e in without]] = 0
                sums = np.cumsum(odds)
                new = int(a + min(np.searchsorted(sums, chance[i] * sums[-1], side="right"), np.flatnonzero(odds)[-1]))
                rest = float(sums[-1] - odds[new - a])
                kept[int(i)] = (int(t), without | {new}, rest if len(without) + 1 < b - a else 0.0)
                heads.append(np.append(old[offsets[i] : offsets[i] + t], new))
                from_piece[i] = t
                place[k] = lattice.target[new]
                position[k] = starts[bounds[i] + t] + lattice.size[new]
            # The rest of the word, then all later words.
            next_word = np.searchsorted(lattice.word_start, s.offsets[going] + position)
            later = lattice.first_word[going + 1] - next_word
            words, open_ = ranges(next_word, later), place >= 0
            owner = np.concatenate([np.flatnonzero(open_), np.repeat(np.arange(len(going)), later)])
            places = np.concatenate([place[open_], lattice.word_place[words]])
            at = np.concatenate([position[open_], lattice.word_start[words] - s.offsets[text_of_word[words]]])
            order = np.argsort(owner, kind="stable")
            owner = owner[order]
            tail, counts = lattice.walk(places[order], at[order], seed[going[owner]])
            cuts = np.concatenate([[0], np.cumsum(np.bincount(owner, counts, len(going)).astype(np.int64))])
            parts = [part for k, head in enumerate(heads) for part in (head, tail[cuts[k] : cuts[k + 1]])]
            edges = np.concatenate(parts) if parts else np.zeros(0, np.int64)
            lengths = np.zeros(n, np.int64)
            lengths[going] = [len(h) for h in heads] + np.diff(cuts) if len(going) else 0

        offsets, filled = np.concatenate([[0], np.cumsum(lengths)]), np.flatnonzero(lengths)
        logs = lattice.log[edges]
        log_probability = np.zeros(n)
        if len(filled):
            log_probability[filled] = np.add.reduceat(logs, offsets[filled])
        results.append(Sample(lattice.piece[edges], offsets, log_probability, value))

        summed = np.append(0.0, np.cumsum(logs))
        reach = np.searchsorted(-summed, horizon - summed[offsets[:-1]], side="right") - offsets[:-1]
        short = np.minimum(lengths, reach)
        front = ranges(offsets[:-1], short)
        bounds, text, logs = np.concatenate([[0], np.cumsum(short)]), np.repeat(np.arange(n), short), logs[front]
        starts, before = np.cumsum(lattice.size[edges[front]]), np.cumsum(logs)
        starts, before = np.append(0, starts), np.append(0.0, before)
        left_out[lengths > short] = -horizon
        starts, before = starts[:-1] - starts[bounds[text]], before[:-1] - before[bounds[text]]
        paths.append((edges, offsets, starts, bounds))
        departed.append(kept)

        with np.errstate(divide="ignore"):
            index = np.arange(len(text)) - bounds[text]
            mass = before + np.log(-np.expm1(logs))
            mass[index < from_piece[text]] = -np.inf
            for i, (t, _, rest) in kept.items():
                mass[bounds[i] + t] = before[bounds[i] + t] + (math.log(rest) if rest > 1e-12 else -math.inf)
            noise = -np.log(_uniform((seed[text] ^ _NOISE) + starts.astype(np.uint64) * _PLACE, 32))
            bound = np.maximum(mass, -1e300) - np.log(np.exp(np.minimum(mass - value[text], 700.0)) + noise)
            bound[mass == -np.inf] = -np.inf
        opens = np.flatnonzero(np.diff(text, prepend=-1))
        for slot in range(samples if len(text) else 0):
            top = np.full(n, -np.inf)
            top[text[opens]] = np.maximum.reduceat(bound, opens)
            where = np.flatnonzero((bound == top[text]) & (bound > -np.inf))
            where = where[np.unique(text[where], return_index=True)[1]]
            column = turn * samples + slot
            agenda[text[where], column] = bound[where]
            origin[text[where], column] = np.column_stack([np.full(len(where), turn), index[where]])
            bound[where] = -np.inf
    return results, agenda.max(axis=1), left_out


def decode_pieces(pieces: np.ndarray, trie: _Trie) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the pieces stand for, and where each piece ends in them."""
    sizes = trie.sizes[pieces]
    return trie.bytes[ranges(trie.starts[pieces], sizes)], np.cumsum(sizes)


def _restored(s: TextSlice, sample: Sample, trie: _Trie, rows: np.ndarray) -> list[bool]:
    """Whether the pieces of each row decode to exactly its text."""
    data, ends = decode_pieces(sample.pieces, trie)
    bounds = np.concatenate([[0], ends])[sample.offsets]
    return [np.array_equal(data[bounds[i] : bounds[i + 1]], s.data[s.offsets[i] : s.offsets[i + 1]]) for i in rows]


_OUTPUT = "sample int, pieces array<int>, log_probability double, inclusion double, restored boolean"


def encode_samples(documents: DataFrame, vocabulary: Vocabulary, key_col: str = "doc_id", text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One row per document and sampled segmentation: ``key``, ``sample`` (from 1), ``pieces``, ``log_probability``, ``inclusion``, ``restored``.

    ``restored`` tells whether the pieces decode to exactly the text.  ``inclusion`` is the probability that the segmentation is among the samples,
    given the noisy value of the first one left out: dividing by it makes
    averages over the samples unbiased.  A text with fewer segmentations than
    samples gives all it has; an empty or null one gives a single row without pieces.
    Rows with equal keys and texts get equal samples.
    """
    kind = documents.schema[key_col].dataType.simpleString()
    chosen = documents.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"), F.xxhash64(F.lit(17), key_col).alias("seed"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(vocabulary)
        for batch in batches:
            seeds = batch.column(2).to_numpy().astype(np.uint64)
            for s in text_slices(batch.column(1), SLICE_BYTES):
                found, next_value = sample_slice(s, seeds[s.first_row : s.first_row + len(s)], trie, samples)
                empty = np.diff(s.offsets) == 0
                for turn, sample in enumerate(found):
                    rows = np.flatnonzero((sample.value > -np.inf) & (~empty | (turn == 0)))
                    with np.errstate(over="ignore"):
                        inclusion = -np.expm1(-np.exp(sample.log_probability - next_value))
                    offsets = np.concatenate([[0], np.cumsum(np.diff(sample.offsets)[rows])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(rows + s.first_row)), pa.array(np.full(len(rows), turn + 1, np.int32)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(sample.pieces.astype(np.int32))),
                        pa.array(sample.log_probability[rows]), pa.array(inclusion[rows]), pa.array(_restored(s, sample, trie, rows), pa.bool_()),
                    ], ["key", "sample", "pieces", "log_probability", "inclusion", "restored"])

    return chosen.mapInArrow(encode, f"key {kind}, {_OUTPUT}")


def decoded_texts(vocabulary: Vocabulary):
    """A column function from arrays of pieces to the texts they stand for; null stays null."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        trie = _trie(vocabulary)
        data, ends = decode_pieces(pc.list_flatten(column).to_numpy(), trie)
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(lengths)])]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        return pc.if_else(column.is_valid(), texts.cast(pa.large_string()).cast(pa.string()), None)

    return decode
