"""Find secrets in text: fixed patterns, and a sequence model for what they miss.

Three patterns find assignments to names such as `password`, access key ids, and long runs of
hexadecimal digits. A linear-chain conditional random field then tags tokens as beginning a
secret, continuing one, or outside. It looks at a token's shape, the words around it and the
file it is in, and the best tags are found by Viterbi's method.

The field tags every token that stands within `NEAR` tokens of a word about credentials or of
a token that looks generated; text far from both isn't read by it. It learns from what the
patterns find in real text, and from examples made by putting invented credentials, and
harmless look-alikes, between the words of that text. So it also knows secrets that have other
names, no digits or few characters.

Defined results: a null or empty text has no spans; spans the model adds never overlap a
pattern's; positions count characters, ends are exclusive.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.samples import sample

KINDS = ("assign", "access", "hex", "model")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Parts of words that credentials go by.
CUES = ("passw", "passphrase", "passcode", "pwd", "secret", "token", "credential", "bearer", "private", "auth", "login", "key", "pass")
_CUE = re.compile("|".join(CUES), re.IGNORECASE)
# Tokens that look generated: 8 characters or more with a digit, or 24 or more.
_GENERATED = re.compile(r"(?<!\S)(?:(?=\S{8})[^\s0-9]*[0-9]\S*|\S{24,})")
# White space, quotes, signs and brackets part tokens; the end of a sentence and base64's filling don't.
_APART = r"\s\"'`:=,;()\[\]{}<>|"
_TOKEN = re.compile(rf"[^{_APART}]*[^{_APART}.!?](?:(?<=[A-Za-z0-9+/]{{16}})={{1,2}})?")
NEAR = 6

BEGIN, INSIDE, OUTSIDE = 0, 1, 2
FEATURES = 1 << 14


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the patterns' matches, by start and then kind."""
    if not text:
        return []
    spans = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _runs(text: str) -> list[list[tuple[int, int]]]:
    """Spans of the tokens near words about credentials or generated tokens, in unbroken runs."""
    low = text.lower()
    anchors = [m.start() for m in _GENERATED.finditer(text)]
    if any(cue in low for cue in CUES):
        anchors = sorted(anchors + [m.start() for m in _CUE.finditer(text)])
    if not anchors:
        return []
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    starts = [start for start, _ in tokens]
    runs: list[list[int]] = []
    for anchor in anchors:
        at = bisect_right(starts, anchor)
        first, last = max(0, at - 1 - NEAR), at + 1 + NEAR
        if runs and first <= runs[-1][1]:
            runs[-1][1] = last
        else:
            runs.append([first, last])
    return [tokens[a:b] for a, b in runs if tokens[a:b]]


def _shape(token: str) -> str:
    """Which kinds of characters a token has, and whether capitals follow small letters."""
    return "".join(k for k, there in (
        ("a", any(c.islower() for c in token)), ("A", any(c.isupper() for c in token)),
        ("0", any(c.isdigit() for c in token)), ("aA", re.search("[a-z][A-Z]", token)),
        ("@", "@" in token), ("/", "//" in token), ("-", any(not c.isalnum() for c in token))) if there)


def _features(text: str, run: list[tuple[int, int]]) -> np.ndarray:
    """Hashed features [token, feature] of a run: each token's shape, its neighbours, its file."""
    words = [text[a:b] for a, b in run]
    low = [w[:40].lower() for w in words]
    cues = [bool(_CUE.search(w)) for w in low]
    file = f"file length={len(text).bit_length() // 2}", f"code={'{' in text or ';' in text}"
    out = []
    for i, (word, (start, _)) in enumerate(zip(words, run)):
        counts = Counter(word)
        entropy = -sum(c / len(word) * math.log2(c / len(word)) for c in counts.values())
        shape, size = _shape(word), min(6, len(word) // 4)
        sign = "".join(text[run[i - 1][1]:start].split())[:3] if i else ""
        cue = next((back for back in (1, 2, 3) if i >= back and cues[i - back]), 0)
        named = ("bias", f"shape={shape}", f"size={size}", f"entropy={int(2 * entropy)}",
                 f"digits={5 * sum(c.isdigit() for c in word) // len(word)}", f"shape={shape} size={size}",
                 f"hex={not word.strip('0123456789abcdefABCDEF')}", f"sign={sign}", f"cue={cue} sign={sign}",
                 f"cue={cue} shape={shape}", f"cue={cue} sign={sign} shape={shape}", f"is cue={cues[i]}",
                 *(f"before{back}={low[i - back] if i >= back else None}" for back in (1, 2)),
                 f"after={low[i + 1] if i + 1 < len(low) else None}", *file)
        out.append([zlib.crc32(f.encode("utf-8", "replace")) % FEATURES for f in named])
    return np.array(out)


@dataclass(frozen=True)
class SecretTagger:
    """Weights of the field: per feature and tag, and between the tags of neighbours."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score [token, tag] of `features` [token, feature]."""
        return self.weights[np.asarray(features)].sum(axis=1)

    def tags(self, features: np.ndarray) -> list[int]:
        """The best sequence of tags (Viterbi)."""
        scores = self.scores(features)
        best, came = scores[0] + self.moves[OUTSIDE], []
        for row in scores[1:]:
            paths = best[:, None] + self.moves
            came.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for back in reversed(came):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Secrets from their begin tag to the last inside tag."""
        found: list[list[int]] = []
        for run in _runs(text):
            for (start, end), tag in zip(run, self.tags(_features(text, run))):
                if tag == BEGIN:
                    found.append([start, end])
                elif tag == INSIDE:
                    found[-1][1] = end
        return [("model", a, b) for a, b in found]


def _expected(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each token's tag [token, tag], and summed over the run those of neighbours' tags [tag, tag]."""
    here, step = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
    forward, backward = np.empty_like(here), np.ones_like(here)
    state = step[OUTSIDE]
    for t, row in enumerate(here):
        state = (state if t == 0 else state @ step) * row
        forward[t] = state = state / state.sum()
    for t in range(len(here) - 1, 0, -1):
        state = step @ (here[t] * backward[t])
        backward[t - 1] = state / state.sum()
    single = forward * backward
    pairs = forward[:-1, :, None] * step * (here * backward)[1:, None, :]
    return single / single.sum(axis=1, keepdims=True), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _examples(text: str, secret: list[tuple[int, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(features, tags) of the runs of a text whose secrets are known."""
    out = []
    for run in _runs(text):
        tags, last = [], None
        for start, end in run:
            within = next((s for s in secret if s[0] < end and start < s[1]), None)
            tags.append(OUTSIDE if within is None else INSIDE if within == last else BEGIN)
            last = within
        out.append((_features(text, run), np.array(tags)))
    return out


# Names that invented credentials get, and what stands between a name and its value.
_GIVEN_NAMES = ("password", "passwd", "pwd", "db_pass", "pass", "passphrase", "secret", "client_secret", "token", "api key",
                "signing key", "private_key", "credential", "auth", "login")
_GIVEN_SIGNS = (' = "', '="', " = ", "=", ": ", ': "', " is ", "='")
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _invented(words: list[str], rng: np.random.Generator) -> tuple[str, list[tuple[int, int]]]:
    """Some of `words` around an invented credential or a harmless look-alike, and the credential's span."""

    def drawn(letters: str, least: int, most: int) -> str:
        return "".join(rng.choice(list(letters), rng.integers(least, most + 1)))

    def word() -> str:
        return words[rng.integers(len(words))]

    digits = "0123456789"
    values = (lambda: "".join(word().capitalize() for _ in range(rng.integers(2, 5))), lambda: drawn(_LETTERS, 10, 40),
              lambda: word().lower() + drawn(digits, 1, 4), lambda: drawn(_LETTERS + digits, 8, 48),
              lambda: drawn(digits + "abcdef", 16, 64), lambda: drawn(_LETTERS + digits + "!#$%&*+-/@^_~", 8, 24) + "x")
    harmless = (word, word, lambda: drawn(digits, 1, 16), lambda: f"{word()}@{word()}.com",
                lambda: f"https://{word()}.com/{word()}/{drawn(digits, 1, 8)}", lambda: f"20{drawn(digits, 2, 2)}-10-{drawn(digits, 2, 2)}")
    sign = _GIVEN_SIGNS[rng.integers(len(_GIVEN_SIGNS))]
    given = _GIVEN_NAMES[rng.integers(len(_GIVEN_NAMES))]
    kind = rng.integers(4)
    name = given if kind < 3 else word()
    if kind == 3 and rng.integers(2):
        value = values[0]()  # a name in code, such as a class
    else:
        value = (values[rng.integers(len(values))] if kind < 2 else harmless[rng.integers(len(harmless))])()
    at = rng.integers(max(1, len(words) - 20))
    before, after = (" ".join(words[a:a + 10]) for a in (at, at + 10))
    start = len(before) + 1 + len(name) + len(sign)
    quote = sign[-1] if sign[-1] in "\"'" else ""
    return f"{before} {name}{sign}{value}{quote} {after}", [(start, start + len(value))] if kind < 2 else []


def train(texts: list[str], passes: int = 5, rate: float = 0.2, decay: float = 1e-4, seed: int = 1) -> SecretTagger:
    """Maximise the likelihood of known tags by stochastic gradient.

    Tags are known from the patterns in `texts`, and from one invented example for each text.
    The gradient is what a run of tokens has minus what the model expects.
    """
    rng = np.random.default_rng(seed)
    # Inside never follows outside, nor starts a run.
    moves = np.array([[0, 0, 0], [0, 0, 0], [0, -1e4, 0]], float)
    weights = np.zeros((FEATURES, 3))
    examples = []
    for text in texts:
        examples += _examples(text, [s[1:] for s in pattern_spans(text)])
        words = re.findall(r"[^\W\d_]{2,20}", text)
        if words:
            examples += _examples(*_invented(words, rng))
    for n in range(passes):
        step = rate / (1 + n)
        for i in rng.permutation(len(examples)):
            features, tags = examples[i]
            single, pairs = _expected(weights[features].sum(axis=1), moves)
            error = np.eye(3)[tags] - single
            np.add.at(weights, features, step * (error[:, None, :] - decay * weights[features]))
            change = -pairs
            np.add.at(change, (tags[:-1], tags[1:]), 1)
            change[OUTSIDE, INSIDE] = 0
            moves += step * 0.1 * change
    return SecretTagger(weights.astype(np.float32), moves.astype(np.float32))


def fit(docs: DataFrame, sample_rows: int = 3000, seed: int = 1) -> SecretTagger:
    """Train on at most `sample_rows` texts of `docs` (doc_id, text), half of them with digits in a row."""
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)
    telling = F.col("text").rlike("[0-9][0-9a-fA-F]{7}|AKIA")
    rows = [r for where in (telling, ~telling)
            for r in sample(texts.where(where), sample_rows // 2, seed).orderBy("doc_id", "text").collect()]
    return train([r.text for r in rows], seed=seed)


def all_spans(text: str | None, model: SecretTagger) -> list[tuple[str, int, int]]:
    """The patterns' spans and those the model adds, by start and then kind."""
    if not text:
        return []
    found = pattern_spans(text)
    added = [s for s in model.spans(text) if not any(s[1] < b and a < s[2] for _, a, b in found)]
    return sorted(found + added, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column, model: SecretTagger) -> Column:
    """Array of structs (kind, start, end) for each text."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t, model)] for t in texts],
                         dtype=object)

    return spans(text)
