"""What the quality models know about a text: hashed n-grams and the shape of its words."""

from __future__ import annotations

import numpy as np

from shopflow.llm.textbytes import SpanCodes, Texts, Words, find_words, grouped_order, pair

BUCKETS = 256
#: Three bytes in a row, single words and pairs of words, each hashed to its own buckets. All
#: pairs of a word with itself share one bucket, so that the models can tell repetition.
FAMILIES = 3
HASHED = FAMILIES * BUCKETS


def _bucket(codes: np.ndarray, family: int) -> np.ndarray:
    return (codes >> np.uint64(56)).astype(np.int64) + family * BUCKETS


def ngrams(texts: Texts, words: Words, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each family, the text and the bucket of every n-gram."""
    data = texts.data.astype(np.uint64)
    if len(data) >= 3:
        grams = (data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:]
        owner = np.repeat(np.arange(len(texts)), np.diff(texts.borders))
        inside = owner[:-2] == owner[2:]
        letters = (owner[:-2][inside], _bucket((grams * np.uint64(0x9E3779B97F4A7C15))[inside], 0))
    else:
        letters = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    same = words.text[:-1] == words.text[1:]
    pairs = np.where(codes[:-1] == codes[1:], np.uint64(0), pair(codes[:-1], codes[1:]))
    return [
        letters,
        (words.text, _bucket(codes, 1)),
        (words.text[1:][same], _bucket(pairs[same], 2)),
    ]


def hashed_shares(texts: Texts) -> np.ndarray:
    """Per text, the share of each bucket among the n-grams of its family."""
    words = find_words(texts)
    codes = SpanCodes(texts.data).of(words.start, words.end)
    counts = np.zeros((len(texts), HASHED), dtype=np.float32)
    for family, (owner, bucket) in enumerate(ngrams(texts, words, codes)):
        found = np.bincount(owner * HASHED + bucket, minlength=len(texts) * HASHED).reshape(len(texts), HASHED)
        counts += found / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]
    return counts


def hashed_scores(texts: Texts, words: Words, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``hashed_shares(texts) @ weights`` without building the matrix."""
    scores = np.zeros(len(texts))
    for owner, bucket in ngrams(texts, words, codes):
        total = np.bincount(owner, weights=weights[bucket], minlength=len(texts))
        scores += total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    return scores


def repeated_words(texts: Texts, words: Words, codes: np.ndarray, window: int = 3) -> np.ndarray:
    """Which words lie in a window of that many words found twice or more in the same text."""
    n = len(codes) - window + 1
    covered = np.zeros(len(codes) + 1, dtype=np.int64)
    if n > 0:
        windows = codes[:n]
        for k in range(1, window):
            windows = pair(windows, codes[k : k + n])
        at = np.flatnonzero(words.text[:n] == words.text[window - 1 :])
        order, new = grouped_order(words.text[at], windows[at])
        group = np.cumsum(new) - 1
        again = at[order[np.bincount(group, minlength=1)[group] > 1]]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + window, -1)
    return np.cumsum(covered[:-1]) > 0


SHAPE_NAMES = (
    "log words", "mean word bytes", "symbols per byte", "upper case per byte", "digits per byte", "punctuation per byte",
    "line breaks per word", "words repeated in windows", "words equal to the one before", "distinct words", "words without letters", "non-ASCII bytes",
)

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>{}[]\\^~_=+@")] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b".,;:!?'\"()-")] = True
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)


def shapes(texts: Texts) -> np.ndarray:
    """Per text, the measures of ``SHAPE_NAMES``; all zero for a text without words."""
    words = find_words(texts)
    codes = SpanCodes(texts.data).of(words.start, words.end)
    n = len(texts)
    size = np.maximum(np.diff(texts.borders), 1)
    count = np.bincount(words.text, minlength=n)
    per_word = np.maximum(count, 1)
    letters = np.concatenate([[0], np.cumsum(_LETTER[texts.data])])
    bare = letters[words.end] == letters[words.start]
    before = np.zeros(len(codes), dtype=bool)
    before[1:] = (codes[1:] == codes[:-1]) & (words.text[1:] == words.text[:-1])
    order, new = grouped_order(words.text, codes)
    of_words = lambda marks: np.bincount(words.text, weights=marks, minlength=n) / per_word
    out = np.stack(
        [
            np.log1p(count),
            of_words(words.end - words.start),
            *(texts.totals(table[texts.data]) / size for table in (_SYMBOL, _UPPER, _DIGIT, _PUNCTUATION)),
            texts.totals(texts.data == 10) / per_word,
            of_words(repeated_words(texts, words, codes)),
            of_words(before),
            np.bincount(words.text[order[new]], minlength=n) / per_word,
            of_words(bare),
            texts.totals(texts.data >= 128) / size,
        ],
        axis=1,
    )
    out[count == 0] = 0
    return out
