"""The queries over whole tables with nulls and repeated rows, against plain Python."""

from __future__ import annotations

import base64
import collections
import hashlib
import re
import zlib

import pytest

from shopstream.llm import queries


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def _rows(df):
    return {r[0]: r for r in df.collect()}


def test_word_statistics_and_limits(spark, odd_dir, texts):
    found = _rows(queries.quality_outliers(spark, odd_dir))
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(*(words[i:] for i in range(5))))
        repeated = {i + j for i, window in enumerate(zip(*(words[i:] for i in range(5)))) if windows[window] > 1 for j in range(5)}
        seen, again = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_license_phrases(spark, odd_dir, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    found = _rows(queries.license_signatures(spark, odd_dir))
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        starts = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]
        places, labels = sorted(i for i, _ in starts), sorted({label for _, label in starts})
        row = found[key]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), *((places[0], places[-1]) if places else (None, None)))
        assert row.base_labels == ",".join(labels) and set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert row.labels == ",".join(sorted(set(row.labels.split(","))))


def _mail(text):
    """E-mail addresses by their definition, found from every possible start."""
    found, free = [], 0
    for match in iter(lambda: re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+").search(text, free), None):
        found.append(match.span())
        free = match.end()
    return found


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_personal_data_of_fixed_kinds(spark, odd_dir, texts):
    found = _rows(queries.private_data_spans(spark, odd_dir))
    assert found.keys() == texts.keys()
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for key, text in texts.items():
        spans = {
            "email": _mail(text) if "@" in text else [],
            "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))],
            "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and _luhn(digits(m))],
            "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15],
        }
        row = found[key]
        assert [row[f"n_{kind}"] for kind in spans] == [len(s) for s in spans.values()]
        ordered = sorted((start, place, f"{kind}:{start}:{end}") for place, (kind, all_) in enumerate(spans.items()) for start, end in all_)
        assert row.base_sha256 == hashlib.sha256(",".join(s for *_, s in ordered).encode()).hexdigest()
        assert {s for *_, s in ordered} <= set(row.spans.split(","))


def test_shards_are_whole_and_nearly_equal(spark, odd_dir, texts):
    found = _rows(queries.minimax_shards(spark, odd_dir))
    assert found.keys() == texts.keys()
    slots, sizes, shards_of = collections.defaultdict(list), collections.Counter(), collections.defaultdict(set)
    for key, text in texts.items():
        row = found[key]
        assert (row["size"], row.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
        shards_of[text].add(row.shard)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(len(t.encode()) + 1 for t in texts.values())
    assert all(len(shards) == 1 for shards in shards_of.values())


def test_archived_pages(spark, odd_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    last = {}
    for key in sorted(pages):
        last[pages[key]] = key
    found = _rows(queries.page_archives(spark, odd_dir))
    assert found.keys() == pages.keys()
    for key, payload in pages.items():
        expected = ("response", None) if last[payload] == key else ("revisit", last[payload])
        row = found[key]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == expected


def test_every_source_comes_near_its_target(spark, odd_dir, texts):
    """Weights 1, 2, 3 in turn share all words; no source gives more than three times its own."""
    source_of = {r.doc_id: r.source for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "source").collect()}
    size = {key: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for key, text in texts.items()}
    own = collections.Counter()
    for key, words in size.items():
        own[source_of[key]] += words
    sources = sorted(own, key=lambda s: (s is None, s))
    weight = {s: 1 + i % 3 for i, s in enumerate(sources)}
    target, left, open_sources = {}, sum(own.values()), set(sources)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * level > 3 * own[s]}
        for s in full or open_sources:
            target[s] = 3 * own[s] if full else weight[s] * level
        left -= sum(target[s] for s in full)
        open_sources = open_sources - full if full else set()

    found, taken = _rows(queries.fair_queue_mix(spark, odd_dir)), collections.Counter()
    assert found.keys() == texts.keys()
    for key, row in found.items():
        assert (row["size"], row.source_size) == (size[key], own[source_of[key]]) and abs(row.target - target[source_of[key]]) < 1e-6
        assert row.taken in (0, size[key], 2 * size[key], 3 * size[key])
        taken[source_of[key]] += row.taken
    largest = {s: max(size[k] for k in size if source_of[k] == s) for s in sources}
    assert all(abs(taken[s] - target[s]) <= 0.5 * largest[s] + 0.01 * target[s] for s in sources)
