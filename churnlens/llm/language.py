"""Language of a text from a small bidirectional recurrent network over its bytes.

A gated recurrent unit reads the UTF-8 bytes forwards, another backwards; from both states
every byte position gets a probability for each language, and a document's probabilities
are the mean over its positions. The network is trained here, in numpy, by backpropagation
through time on windows of labelled texts.

Texts are read in windows of `WINDOW` bytes, each starting from a zero state as in
training; every byte of every text lies in exactly one window.

Defined results: a text that is null or has no letter is "und" with score 0, and so is
every text if no labelled row had both a text and a language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.samples import piece, sample_each

WINDOW = 96
UNKNOWN = "und"
PAD = 256  # the symbol after the end of a text
# Windows read together; bounds memory whatever the length of a text.
BATCH_WINDOWS = 4096


@dataclass(frozen=True)
class ByteTagger:
    """Weights of the network: per direction an input table, recurrent weights and biases."""

    languages: tuple[str, ...]
    params: dict[str, np.ndarray]

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities [step, window, language] for `windows` [window, step] of symbols."""
        hidden = [_read(self.params, d, windows)[0] for d in "fb"]
        return _softmax(_logits(self.params, hidden))

    def document_probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Mean position probabilities [text, language]; zeros for a text without bytes."""
        total = np.zeros((len(texts), len(self.languages)))
        data = [(t or "").encode("utf-8", "replace") for t in texts]
        owner = np.repeat(np.arange(len(data)), [-(-len(d) // WINDOW) for d in data])
        if not len(owner):
            return total
        padded = [np.frombuffer(d + b"\0" * (-len(d) % WINDOW), np.uint8) for d in data]
        symbols = np.concatenate(padded).astype(np.int16).reshape(-1, WINDOW)
        lengths = np.array([len(d) for d in data])
        last = np.flatnonzero(np.diff(owner, append=-1))
        for row, n in zip(last, lengths[owner[last]] % WINDOW):
            if n:
                symbols[row, n:] = PAD
        for start in range(0, len(symbols), BATCH_WINDOWS):
            part = symbols[start:start + BATCH_WINDOWS]
            prob = self.position_probabilities(part)
            prob *= (part.T != PAD)[:, :, None]
            np.add.at(total, owner[start:start + BATCH_WINDOWS], prob.sum(axis=0))
        return total / np.maximum(lengths, 1)[:, None]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    x /= x.sum(axis=-1, keepdims=True)
    return x


def _logits(params: dict, hidden: list[np.ndarray]) -> np.ndarray:
    return hidden[0] @ params["of"] + hidden[1] @ params["ob"] + params["o"]


def _read(params: dict, direction: str, windows: np.ndarray, keep: bool = False):
    """States [step, window, hidden] of one direction; with `keep`, also what training needs.

    sigmoid(x) is (1 + tanh(x / 2)) / 2, so all gates of a step take one call of tanh.
    """
    table, recurrent, bias = (params[k + direction] for k in ("x", "h", "c"))
    size = recurrent.shape[0]
    steps = windows.T
    order = range(len(steps)) if direction == "f" else range(len(steps) - 1, -1, -1)
    states = np.empty((len(steps), windows.shape[0], size), np.float32)
    state = np.zeros((windows.shape[0], size), np.float32)
    kept = []
    for t in order:
        seen = table[steps[t]]
        past = state @ recurrent
        gates = np.tanh(0.5 * (seen[:, :2 * size] + past[:, :2 * size]))
        gates += 1
        gates *= 0.5
        reset, update = gates[:, :size], gates[:, size:]
        inner = past[:, 2 * size:] + bias
        new = np.tanh(seen[:, 2 * size:] + reset * inner)
        if keep:
            kept.append((t, state, reset, update, inner, new))
        state = new + update * (state - new)
        states[t] = state
    return states, kept


def _gradients(params: dict, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
    """Mean cross-entropy over all positions, and its gradient through every step."""
    read = {d: _read(params, d, windows, keep=True) for d in "fb"}
    prob = _softmax(_logits(params, [read["f"][0], read["b"][0]]))
    steps, rows, _ = prob.shape
    picked = prob[:, np.arange(rows), labels]
    loss = float(-np.log(np.maximum(picked, 1e-9)).mean())
    prob[:, np.arange(rows), labels] -= 1
    error = prob / (steps * rows)
    grad = {k: np.zeros_like(v) for k, v in params.items()}
    grad["o"] = error.sum(axis=(0, 1))
    for d in "fb":
        states, kept = read[d]
        recurrent = params["h" + d]
        size = recurrent.shape[0]
        grad["o" + d] = np.tensordot(states, error, axes=([0, 1], [0, 1]))
        from_output = error @ params["o" + d].T
        carried = np.zeros((rows, size), np.float32)
        for t, before, reset, update, inner, new in reversed(kept):
            down = from_output[t] + carried
            d_new = down * (1 - update) * (1 - new * new)
            d_update = down * (before - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            d_inner = d_new * reset
            seen = np.concatenate([d_reset, d_update, d_new], axis=1)
            past = np.concatenate([d_reset, d_update, d_inner], axis=1)
            np.add.at(grad["x" + d], windows[:, t], seen)
            grad["h" + d] += before.T @ past
            grad["c" + d] += d_inner.sum(axis=0)
            carried = down * update + past @ recurrent.T
    return loss, grad


def train(texts: list[str], languages: list[str], hidden: int = 8, steps: int = 400,
          batch: int = 192, rate: float = 0.02, seed: int = 1) -> ByteTagger:
    """Train on windows at random places of the texts, each language drawn equally often."""
    names = tuple(sorted(set(languages)))
    rng = np.random.default_rng(seed)
    data = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8).astype(np.int16) for t in texts]
    by_language = [[d for d, l in zip(data, languages) if l == name and len(d)] for name in names]
    params = {"o": np.zeros(len(names), np.float32)}
    for d in "fb":
        params["x" + d] = rng.normal(0, 0.3, (PAD + 1, 3 * hidden)).astype(np.float32)
        params["h" + d] = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)
        params["c" + d] = np.zeros(hidden, np.float32)
        params["o" + d] = rng.normal(0, hidden ** -0.5, (hidden, len(names))).astype(np.float32)
    usable = [i for i, docs in enumerate(by_language) if docs]
    if not usable or len(names) < 2:
        return ByteTagger(names, params)
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    for step in range(1, steps + 1):
        labels = rng.choice(usable, batch)
        windows = np.full((batch, WINDOW), PAD, np.int16)
        for row, label in enumerate(labels):
            text = by_language[label][rng.integers(len(by_language[label]))]
            start = rng.integers(max(1, len(text) - WINDOW + 1))
            part = text[start:start + WINDOW]
            windows[row, :len(part)] = part
        _, grad = _gradients(params, windows, labels)
        for k, g in grad.items():  # Adam with a rate that falls to a tenth
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            scale = rate * (1 - 0.9 * step / steps) / (1 - 0.9 ** step)
            params[k] = (params[k] - scale * mean[k] / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return ByteTagger(names, params)


def fit(labelled: DataFrame, sample_rows: int = 500, sample_chars: int = 4000, seed: int = 1,
        **training) -> ByteTagger:
    """Train on `labelled` (doc_id, text, lang; other columns are ignored).

    At most `sample_rows` texts of each language reach the driver, so that rare languages are
    learnt too. Of a longer text they bring `sample_chars` characters from a seeded place.
    Prediction reads whole texts.
    """
    usable = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & (F.length("text") > 0))
    rows = (sample_each(usable, "lang", sample_rows, seed)
            .select("doc_id", piece(F.col("text"), sample_chars, seed).alias("text"), "lang")
            .orderBy("doc_id", "lang", "text").collect())
    return train([r.text for r in rows], [r.lang for r in rows], seed=seed, **training)


def predict(text: Column, model: ByteTagger) -> Column:
    """Struct of `lang_pred` and `score` (the pooled probability of that language)."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series, readable: pd.Series) -> pd.DataFrame:
        if not model.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        prob = model.document_probabilities([t if r else None for t, r in zip(texts, readable)])
        best = prob.argmax(axis=1)
        known = readable.to_numpy(bool)
        return pd.DataFrame({
            "lang_pred": np.where(known, np.array(model.languages, object)[best], UNKNOWN),
            "score": np.where(known, prob[np.arange(len(prob)), best].clip(0, 1), 0.0),
        })

    return predicted(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))
