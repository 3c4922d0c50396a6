"""Language identification by a conditional random field over words.

Every word gets a language, helped by its neighbours, so text that switches
between languages is split where it switches. Features are prefixes,
suffixes, byte trigrams, the word itself and whether it belongs to a
language's lexicon. The document's language is the one with the largest
share of letters.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.llm.crf import ChainModel, Chains, fit, join_chains
from skytrack.llm.tables import append_arrow, sample_per_value
from skytrack.llm.texts import BYTE_VALUES, SPACE, RangeHash, Words, mix, split_words, text_chunks

LETTER_WORDS = bytes(b if chr(b) in "abcdefghijklmnopqrstuvwxyz" or b >= 0x80 else SPACE for b in range(256))
FEATURE_BITS = 17
SNIPPET = 40  # words a training chain takes from one document before it switches
UNKNOWN = "und"


class Lexicon:
    """Words of the sample that occur almost only in one language."""

    def __init__(self, words: np.ndarray, label: np.ndarray, labels: int, least: int = 5, purity: float = 0.9):
        known, place = np.unique(words, return_inverse=True)
        counts = np.bincount(place * labels + label, minlength=len(known) * labels).reshape(-1, labels)
        sure = (counts.sum(1) >= least) & (counts.max(1, initial=0) >= purity * counts.sum(1))
        self.words, self.label, self.labels = known[sure], counts[sure].argmax(1), labels

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """Label of each word, or the number of labels where it is not listed."""
        if not len(self.words):
            return np.full(len(words), self.labels)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.label[at], self.labels)


def word_features(words: Words, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """(word, feature) pairs in the order of words."""
    n, start, end = len(words.start), words.start, words.end
    hashed = RangeHash(BYTE_VALUES[words.data])
    columns = [words.hash]
    for size in (2, 3, 4):
        columns.append(hashed(start, np.minimum(start + size, end)) + np.uint64(size))
        columns.append(hashed(np.maximum(end - size, start), end) + np.uint64(10 + size))
    columns.append(lexicon.lookup(words.hash).astype(np.uint64) + np.uint64(100))
    fixed = np.stack(columns, 1)
    grams = np.maximum(end - start - 2, 0)
    count = grams + fixed.shape[1]
    at = np.repeat(np.arange(n), count)
    inner = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
    value = np.empty(len(at), np.uint64)
    lead = inner < fixed.shape[1]
    value[lead] = fixed.ravel()
    byte = (start[at] + inner - fixed.shape[1])[~lead]
    data = words.data.astype(np.uint64)
    value[~lead] = data[byte] | data[byte + 1] << np.uint64(8) | data[byte + 2] << np.uint64(16) | np.uint64(1 << 24)
    return at, (mix(value) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _split(texts: pa.Array) -> Words:
    lowered = pc.utf8_lower(texts.cast(pa.large_string())).cast(pa.large_binary())
    return split_words(lowered, LETTER_WORDS)


def train(texts: list[str], langs: list[str], seed: int = 0) -> tuple[list[str], Lexicon, ChainModel]:
    """Fit lexicon and model. The documents are in one language each, so
    snippets of several are strung together to show what switches look like."""
    names = sorted(set(langs))
    lang = np.array([names.index(x) for x in langs], np.int64)
    split = [(at, _split(chunk)) for at, chunk in text_chunks(pa.array(texts, pa.large_string()), 1 << 19)]
    label = np.concatenate([lang[at + w.text] for at, w in split])
    lexicon = Lexicon(np.concatenate([w.hash for _, w in split]), label, len(names))
    text = np.concatenate([at + w.text for at, w in split])
    whole = join_chains([Chains(*word_features(w, lexicon), np.zeros(len(w.hash), bool)) for _, w in split])
    at, feature = whole.at, whole.feature
    starts = np.searchsorted(text, np.arange(len(texts)))
    snippet = (np.arange(len(label)) - starts[text]) // SNIPPET
    begins = np.flatnonzero(np.diff(snippet, prepend=-1) | np.diff(text, prepend=-1))
    sizes = np.diff(np.append(begins, len(label)))
    order = np.random.default_rng(seed).permutation(len(begins))
    place = np.empty(len(begins), np.int64)
    place[order] = np.cumsum(sizes[order]) - sizes[order]
    moved = np.repeat(place - begins, sizes) + np.arange(len(label))
    by = np.argsort(moved[at], kind="stable")
    first, shuffled = np.zeros(len(label), bool), np.empty_like(label)
    first[place[order[::8]]] = True
    shuffled[moved] = label
    chains = Chains(moved[at][by], feature[by], first)
    return names, lexicon, fit(chains, shuffled, len(names), 1 << FEATURE_BITS, epochs=4)


def _label(text_col: str, shared):
    def run(batch: pa.RecordBatch):
        names, lexicon, model = shared.value
        best, score, runs = [], [], []
        for _, texts in text_chunks(batch.column(text_col)):
            words = _split(texts)
            first = np.diff(words.text, prepend=-1) != 0
            # Most words recur, so each distinct word is scored once.
            order = np.argsort(words.hash)
            fresh = np.diff(words.hash[order], prepend=np.uint64(0)) != 0
            fresh[:1] = True
            distinct = order[fresh]
            once = replace(words, start=words.start[distinct], end=words.end[distinct], hash=words.hash[distinct])
            scores = np.empty((len(order), len(names)))
            scores[order] = model.scores(Chains(*word_features(once, lexicon), fresh[fresh]))[np.cumsum(fresh) - 1]
            chance = model.marginals(scores, first)
            size = words.end - words.start
            total = np.stack([np.bincount(words.text, chance[:, k] * size, len(texts)) for k in range(len(names))], 1)
            share = total / np.maximum(total.sum(1, keepdims=True), 1)
            best += [names[k] for k in share.argmax(1)]
            score.append(np.clip(share.max(1), 0, 1))
            chosen = chance.argmax(1)
            begin = np.flatnonzero(first | (np.diff(chosen, prepend=-1) != 0))
            texts_runs = [[] for _ in range(len(texts))]
            for t, s, e, k in zip(words.text[begin].tolist(), (begin - words.first[words.text[begin]]).tolist(),
                                  np.diff(np.append(begin, len(first))).tolist(), chosen[begin].tolist(), strict=True):
                texts_runs[t].append({"start": s, "end": s + e, "lang": names[k]})
            runs += texts_runs
        return best, np.concatenate(score), runs

    return run


def label_languages(
    docs: DataFrame, labelled: Column, sample_docs: int = 1000, sample_chars: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Documents with ``lang_pred``, ``score`` (its share of the letters, 0 to
    1) and ``lang_runs`` (stretches of words in one language; words are runs
    of letters).

    The model learns from about ``sample_docs`` rows, chosen by id and spread
    evenly over the languages, where ``labelled`` holds and the language is
    known; of long texts it reads the first ``sample_chars`` characters. All
    texts are labelled whole. A text that is null or has no letter is
    ``und`` with score 0; so is every text if there is nothing to learn from.
    Input columns named like the new ones are replaced.
    """
    known = docs.where(labelled & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    excerpt = F.substring(F.col(text_col), 1, sample_chars)
    rows = sample_per_value(known.select(id_col, excerpt.alias("text"), F.col(lang_col).cast("string").alias("lang")),
                            "lang", sample_docs, id_col).collect()
    kinds = "lang_pred string, score double, lang_runs array<struct<start:int,end:int,lang:string>>"
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    if not any(r.text.strip() for r in rows):
        return append_arrow(docs, lambda b: ([UNKNOWN] * len(b), [0.0] * len(b), [[]] * len(b)), kinds)
    model = docs.sparkSession.sparkContext.broadcast(train([r.text for r in rows], [r.lang for r in rows]))
    return append_arrow(docs, _label(text_col, model), kinds).withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(letters, F.col("score")).otherwise(0.0)})
