"""Personal data and secrets, found by fixed patterns and by weak supervision.

Fixed patterns give e-mail addresses, IP addresses, payment cards and phone
numbers; these always count.  Looser patterns give candidates: opaque strings,
values that a private field name announces, phone numbers without a country code,
bank accounts, identity numbers, masked addresses.  No
labelled examples are needed for them: several labelers (known formats, a
gazetteer of field names, the surrounding text, the look of the string) vote or
abstain on each candidate, expectation-maximisation estimates from all votes how
reliable each labeler is, and a logistic classifier trained on the resulting
probabilities decides.

The votes and features of a candidate take few values, so both models are fitted
on counts of their combinations, which cover every candidate of the corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "local_phone", "id_number", "masked_email", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATES = {
    "secret": re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"),
    "local_phone": re.compile(r"(?<![0-9+(-])\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9-])"),
    "id_number": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "iban": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
    "masked_email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z0-9-]++)+"),
}
#: Least length of an opaque string that no field name announces.
MIN_SECRET = 16

#: Names in English, German, French and Spanish whose value is private whatever it is.
SECRET_NAMES = (
    "password passwd pwd passphrase passcode pin credential credentials passwort kennwort geheimzahl mot_de_passe contraseña "
    "api_key access_key secret_key private_key auth_key client_secret access_token auth_token api_token session_token"
).split()
#: Everyday words that are field names only before a colon or equals sign, and only for values of a certain form.
CODE_NAMES = "key token secret auth bearer schlüssel clé jeton clave".split()
PHONE_NAMES = "phone telephone tel mobile cell call fax contact telefon handy mobil téléphone portable teléfono móvil celular contacto".split()
NUMBER_NAMES = "ssn social_security passport insurance account iban ausweis reisepass konto kontonummer passeport compte pasaporte cuenta dni".split()
#: Names of harmless strings, and words that say something about a password instead of giving it.
HARMLESS_NAMES = frozenset("isbn issn doi version commit revision checksum sha md5 hash build order article figure table page model part serial release id".split())
STATE_WORDS = frozenset(
    "required optional protected reset needed missing invalid incorrect wrong expired changed forgotten hidden empty none null true false yes no "
    "erforderlich notwendig optional falsch abgelaufen vergessen geändert requis obligatoire facultatif incorrect expiré oublié "
    "requerido requerida obligatorio obligatoria opcional incorrecta caducada olvidada not the a an your my to of for is must should".split()
)


def _names(names: list[str]) -> str:
    """A pattern for the names as whole words; an underscore stands for a space, a hyphen or nothing, too."""
    return "|".join(sorted((name.replace("_", "[ _-]?") for name in names), key=len, reverse=True))


#: What stands right before a colon or equals sign, and a password told in a sentence.
_NAME_BEFORE_SIGN = re.compile(
    rf"(?<![^\W\d_])(?:(?P<secret>{_names(SECRET_NAMES)})|(?P<code>{_names(CODE_NAMES)})|(?P<phone>{_names(PHONE_NAMES)})|(?P<number>{_names(NUMBER_NAMES)}))"
    r"[\"')\]]?[ \t]*\Z", re.IGNORECASE,
)
_SIGN = re.compile(r"[:=][ \t]*")
_TOLD = re.compile(rf"\b(?:my|our|your|his|her|their|mein|unser|dein|ihr|mon|notre|votre|mi|nuestra|tu|su) (?:{_names(SECRET_NAMES)}) (?:is|ist|lautet|est|es) ", re.IGNORECASE)
#: A value: what stands in quotes, or all up to white space, a tag or the next field; a passphrase goes on to the end of its clause.
_QUOTED = re.compile(r"""(["'])([^\n]+?)\1(?![A-Za-z0-9])""")
_VALUE = re.compile(r"""(?:(?!</?[A-Za-z]|[&,;][A-Za-z_]+[=:]|["'](?:[\s,;)}\]]|$))\S)+""")
_PHRASE = re.compile(r"""[^\n.,;<>"]+""")
#: Forms that values of everyday names must have: letters and digits mixed, a phone number that is no span of years, a long number.
_FORMS = {
    "code": re.compile(r"(?=[^0-9\s]*[0-9])(?=[^A-Za-z\s]*[A-Za-z])(?:[A-Za-z0-9]{8,}(?![A-Za-z0-9_+/.-])|[A-Za-z0-9_+/=.-]{16,})"),
    "phone": re.compile(r"(?!(?:19|20)[0-9]{2} ?[-/] ?(?:19|20)[0-9]{2}(?![0-9]))\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
    "number": re.compile(r"[A-Z]{0,3}[0-9](?:[ .-]?[A-Z0-9]){5,33}(?![A-Za-z0-9])"),
}
_KNOWN_FORMAT = re.compile(r"A[KS]IA[A-Z0-9]{16}|gh[pousr][A-Za-z0-9]{36}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|eyJ[A-Za-z0-9]+")
_WORD_BEFORE = re.compile(r"([A-Za-z]+)[^A-Za-z]{0,6}\Z")
_SWITCH = re.compile(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
LABELERS = ("format", "gazetteer", "context", "look")

#: How often votes are held to be right beforehand, and how many votes that weighs.
PRIOR_RIGHT, PRIOR_WEIGHT = 0.9, 10


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c not in " -"]
    if not 14 <= len(digits) <= 19:
        return False
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every e-mail address, IP address, payment card and phone number."""
    spans = [(start, end, "email") for start, end in _emails(text)]
    if _DIGIT.search(text):
        spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
        spans += [(*m.span(), "card") for m in _CARD.finditer(text) if _is_card(m[0])]
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _is_iban(match: str) -> bool:
    digits = match.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in digits[4:] + digits[:4])) % 97 == 1


def _votes(text: str, start: int, end: int, kind: str, announced: bool) -> str:
    """One character per labeler: + for private, - for harmless, 0 for no opinion."""
    value = text[start:end]
    digits = [c for c in value if c.isdigit()]
    if kind == "secret":
        switches = len(_SWITCH.findall(value))
        form = "+" if _KNOWN_FORMAT.fullmatch(value) else "0"
        look = "+" if switches >= 4 else "-" if switches <= 1 and not announced else "0"
    else:
        invalid = digits[:1] in (["0"], ["1"]) if kind == "local_phone" else kind == "id_number" and digits[:3] in (["0"] * 3, ["6"] * 3)
        form = "0" if kind == "masked_email" else "-" if invalid else "+"
        look = "-" if digits and len(set(digits)) <= 2 else "+"
    near = text[max(0, start - 1) : start] + text[end : end + 1]
    around = "+" if announced else "-" if "/" in near or "_" in near or near[:1] == "." else "0"
    return form + ("+" if announced else "0") + around + look


def _announced_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the values that a private field name announces."""
    found = [(told.end(), "secret", told[0]) for told in _TOLD.finditer(text)]
    for sign in _SIGN.finditer(text):
        before = text[max(0, sign.start() - 40) : sign.start()]
        if name := _NAME_BEFORE_SIGN.search(before):
            found.append((sign.end(), name.lastgroup, name[0]))
    for start, form, name in found:
        if quoted := _QUOTED.match(text, start):
            start, end = quoted.span(2)
        else:
            value = (_PHRASE if "passphrase" in name.lower() else _VALUE).match(text, start)
            end = start + len(value[0].rstrip(" \t\r.,;:)]}")) if value else start
        if form != "secret":
            value = _FORMS[form].match(text, start)
            end = value.end() if value else start
        elif text[start:end].lower() in STATE_WORDS:
            continue
        if end > start:
            yield start, end


def _is_harmless(text: str, start: int, end: int) -> bool:
    """Whether the word before names something harmless; a provider's own key format is private all the same."""
    word = _WORD_BEFORE.search(text[max(0, start - 40) : start])
    return bool(word) and word[1].lower() in HARMLESS_NAMES and text[start : start + 4] not in ("AKIA", "ASIA")


def candidate_spans(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and features (kind, votes, length class) of spans that may be private, outside those taken."""
    found = [(*span, "secret", True) for span in _announced_values(text)]
    if _DIGIT.search(text) or "at)" in text or "at]" in text:
        found += [
            (*m.span(), kind, False)
            for kind, pattern in _CANDIDATES.items()
            for m in pattern.finditer(text)
            if not (kind == "secret" and (len(m[0]) < MIN_SECRET or m[0].isdigit() or _is_harmless(text, *m.span())) or kind == "iban" and not _is_iban(m[0]))
        ]
    result, free = [], 0
    covered = sorted((start, end) for start, end, _ in taken)
    at = 0
    for start, end, kind, announced in sorted(found, key=lambda s: (s[0], -s[1], s[2] == "secret")):
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        if start >= free and not (at < len(covered) and covered[at][0] < end):
            result.append((start, end, kind, f"{kind}|{_votes(text, start, end, kind, announced)}|{min(6, (end - start) // 8)}"))
            free = end
    return result


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("features", pa.string())]))


def scan_spans(documents: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key`` and ``spans`` of every document: fixed ones without features, candidates with.  ``kind`` counts in KINDS."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = base_spans(text)
                spans = [(s, KINDS.index(k), e, None) for s, e, k in base] + [(s, KINDS.index(k), e, f) for s, e, k, f in candidate_spans(text, base)]
                rows.append([dict(zip(("start", "kind", "end", "features"), span)) for span in sorted(spans, key=lambda x: x[:3])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _SPANS)], ["key", "spans"])

    key = documents.schema[key_col].dataType.simpleString()
    chosen = documents.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(scan, f"key {key}, spans array<struct<start int, kind int, end int, features string>>")


def label_reliability(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote combinations.

    ``votes`` holds 1, -1 or 0 for every combination and labeler, ``counts`` how
    often each combination occurs.  Returns the probability that a candidate
    with that combination is private, and for every labeler and truth (harmless,
    private) how often its votes are right.

    A labeler that abstains says nothing about the truth.  None is held to be wrong
    more often than right: that would only swap the meaning of the two truths.
    """
    private = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    minus, plus = (votes == -1).astype(float), (votes == 1).astype(float)
    for _ in range(steps):
        harmless_weight, private_weight = counts * (1 - private), counts * private
        agreed = np.stack([harmless_weight @ minus, private_weight @ plus]) + PRIOR_WEIGHT * PRIOR_RIGHT
        voted = np.stack([harmless_weight @ (minus + plus), private_weight @ (minus + plus)]) + PRIOR_WEIGHT
        right = np.clip(agreed / voted, 0.5, 1 - 1e-6)
        odds = np.log((private_weight.sum() + 1) / (harmless_weight.sum() + 1))
        odds = odds + plus @ np.log(right[1] / (1 - right[0])) + minus @ np.log((1 - right[1]) / right[0])
        private = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return private, right.T


def _indicators(features: list[str]) -> np.ndarray:
    """Ones and zeros for a candidate's kind, votes and length class, and a constant."""
    names = ["", *(f"k{k}" for k in KINDS), *(f"{i}{v}" for i in range(len(LABELERS)) for v in "+-"), *(f"l{n}" for n in range(7))]
    rows = np.zeros((len(features), len(names)))
    for row, text in zip(rows, features):
        kind, votes, length = text.split("|")
        for name in ("", f"k{kind}", f"l{length}", *(f"{i}{v}" for i, v in enumerate(votes) if v != "0")):
            row[names.index(name)] = 1
    return rows


def span_classifier(scanned: DataFrame) -> dict[str, float]:
    """Probability of being private for every combination of features among the candidates.

    The combinations are bounded by the kinds, votes and length classes, so
    they are counted over all documents and fitted on the driver.
    """
    features = scanned.select(F.explode("spans.features").alias("features")).filter("features is not null")
    found = sorted(map(tuple, features.groupBy("features").count().collect()))
    if not found:
        return {}
    names, counts = [f for f, _ in found], np.array([float(n) for _, n in found])
    votes = np.array([["-0+".index(v) - 1 for v in f.split("|")[1]] for f in names])
    private, _ = label_reliability(votes, counts)
    x, weights = _indicators(names), counts / counts.sum()
    slopes = np.zeros(x.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(x @ slopes, -30, 30)))
        gradient = x.T @ (weights * (guess - private)) + 1e-4 * slopes
        curve = (x * (weights * guess * (1 - guess))[:, None]).T @ x + 1e-4 * np.eye(len(slopes))
        slopes -= np.linalg.solve(curve, gradient)
    return {f: 1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for f, s in zip(names, x @ slopes)}


def _accepted(model: dict[str, float]) -> list[str]:
    return [features for features, chance in model.items() if chance >= 0.5]


def private_spans(documents: DataFrame, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key`` and ``spans`` (start, kind, end, features) of every document, by start and then kind.

    Offsets count code points, the end is exclusive, ``kind`` counts in KINDS;
    ``features`` is null for spans of the fixed patterns.  A null text counts as
    empty and has no spans.  Rows with equal keys stay separate.
    """
    scanned = stored(scan_spans(documents, key_col, text_col), "private-spans")
    accepted = _accepted(span_classifier(scanned))
    chosen = lambda s: s["features"].isNull() | (s["features"].isin(accepted) if accepted else F.lit(False))
    return scanned.select("key", F.filter("spans", chosen).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact_private(documents: DataFrame, text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """``documents`` with every private span replaced by its kind in angle brackets, and lengths (where held) brought up to date.

    All other columns stay as they are, and so does a null text.
    """
    texts = documents.select(F.lit(0).alias("key"), F.col(text_col).alias("text"))
    accepted = frozenset(_accepted(span_classifier(scan_spans(texts, "key", "text"))))

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        base = base_spans(text)
        spans = sorted(base + [(s, e, k) for s, e, k, f in candidate_spans(text, base) if f in accepted])
        parts, free = [], 0
        for start, end, kind in spans:
            if start >= free:
                parts += [text[free:start], f"<{kind}>"]
            free = max(free, end)
        return "".join([*parts, text[free:]])

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([clean(t.as_py()) for t in texts], pa.string())

    result = documents.withColumn(text_col, cleaned(F.col(text_col)))
    if length_col in documents.columns:
        result = result.withColumn(length_col, F.length(text_col).cast(documents.schema[length_col].dataType))
    return result
