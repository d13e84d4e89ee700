"""A linear-chain conditional random field that labels words with languages.

Features of a word are its affixes, its letter bigrams and trigrams, and, for
frequent words of the training texts, the word itself (the lexicon).  Learned
transitions say how readily a text switches language from one word to the
next.  Forward-backward gives each word's label probabilities within a chain of
words; all chains of a batch advance together in numpy.
"""

from __future__ import annotations

import numpy as np

#: Words per chain; a longer text is read as several chains.
CHAIN = 48
#: Letters that n-grams look at, the most a word may have; cut longer ones.
LETTERS = 14
BUCKETS = 1 << 15
#: A word is in the lexicon if the training texts hold it this often.
LEXICON_COUNT = 5
#: How far texts of a language that the model has not learned stay below a
#: language's own in mean log frequency; used if there is no other to compare.
FOREIGN_DISTANCE = 3.4
PRIME = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray, kind: int) -> np.ndarray:
    mixed = (values + np.uint64(kind)) * PRIME
    return (mixed ^ (mixed >> np.uint64(29))) * PRIME


def word_features(words: list[str], lexicon: np.ndarray) -> np.ndarray:
    """Feature numbers per word, padded with 0, which has no weight."""
    letters = np.array(words, f"U{LETTERS}").view(np.uint32).reshape(len(words), LETTERS).astype(np.uint64)
    tails = np.array([word[-3:][::-1] for word in words], "U3").view(np.uint32).reshape(-1, 3).astype(np.uint64)
    shift = np.uint64(21)
    columns = []

    def add(values: np.ndarray, present: np.ndarray, kind: int) -> None:
        buckets = (_mixed(values, kind) >> np.uint64(40)) % np.uint64(BUCKETS - 1) + np.uint64(1)
        columns.append(np.where(present, buckets, np.uint64(0)))

    for ends, kind in ((letters, 1), (tails, 2)):
        value = np.zeros(len(words), np.uint64)
        for n in range(3):
            value = (value << shift) | ends[:, n]
            add(value, ends[:, n] > 0, 10 * kind + n)
    pairs = (letters[:, :-1] << shift) | letters[:, 1:]
    triples = (pairs[:, :-1] << shift) | letters[:, 2:]
    for at in range(LETTERS - 1):
        add(pairs[:, at], letters[:, at + 1] > 0, 3)
    for at in range(LETTERS - 2):
        add(triples[:, at], letters[:, at + 2] > 0, 4)
    whole = whole_word_keys(words)
    if len(lexicon):
        at = np.searchsorted(lexicon, whole).clip(max=len(lexicon) - 1)
        columns.append(np.where(lexicon[at] == whole, np.uint64(BUCKETS) + at.astype(np.uint64), np.uint64(0)))
    return np.stack(columns, axis=1).astype(np.int32)


def whole_word_keys(words: list[str]) -> np.ndarray:
    """A 64-bit key per word, the same in every process."""
    letters = np.array(words, f"U{LETTERS}").view(np.uint32).reshape(len(words), LETTERS)
    key = np.array([len(word) for word in words], np.uint64)
    for at in range(LETTERS):
        key = _mixed(key ^ letters[:, at], 7)
    return key


def forward_backward(emissions: np.ndarray, transitions: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, ...]:
    """Label probabilities per word, and expected transitions over all chains.

    ``emissions`` is (chains, words, labels) in logarithms; ``present`` marks
    the words of each chain, which stand at its start.
    """
    n_chains, length, n_labels = emissions.shape
    scores = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    scores[~present] = 1.0
    moves = np.exp(transitions - transitions.max())
    forward = np.empty_like(scores)
    backward = np.empty_like(scores)
    forward[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        step = (forward[:, t - 1] @ moves) * scores[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    backward[:, -1] = 1.0
    for t in range(length - 2, -1, -1):
        step = (backward[:, t + 1] * scores[:, t + 1]) @ moves.T
        step = np.where(present[:, t + 1, None], step, 1.0)
        backward[:, t] = step / step.sum(axis=1, keepdims=True)
    marginals = forward * backward
    marginals /= marginals.sum(axis=2, keepdims=True)
    ahead = scores[:, 1:] * backward[:, 1:]
    norm = np.einsum("ctk,kl,ctl->ct", forward[:, :-1], moves, ahead, optimize=True)
    weight = (present[:, 1:] / norm)[..., None] * ahead
    expected = moves * np.einsum("ctk,ctl->kl", forward[:, :-1], weight, optimize=True)
    return marginals, expected


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all runs that begin at ``starts``, one run after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class LanguageCrf:
    """Weights of a fitted model: ``labels``, feature weights, transitions, lexicon.

    ``usual`` tells texts of the learned languages from others (see ``usual_features``).
    """

    def __init__(
        self, labels: list[str], weights: np.ndarray, transitions: np.ndarray, lexicon: np.ndarray, usual: np.ndarray
    ):
        self.labels = labels
        self.weights = weights
        self.transitions = transitions
        self.lexicon = lexicon
        self.usual = usual

    def emissions(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Score of each word for each label, and how usual the word is in each language."""
        scores = np.empty((len(words), len(self.labels)), np.float32)
        usual = np.empty_like(scores)
        for at in range(0, len(words), 5000):
            features = word_features(words[at : at + 5000], self.lexicon)
            scores[at : at + 5000] = self.weights[features].sum(axis=1)
            usual[at : at + 5000] = mean_values(self.usual, features)
        return scores, usual

    def marginals(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Label probabilities of the words of some texts, given in text order.

        ``emissions`` is (words, labels) and ``lengths`` the words per text.
        Every text starts a chain, and another one every CHAIN words, so that
        no text bears on its neighbours.
        """
        n_labels = emissions.shape[1]
        n_chains = -(-lengths // CHAIN)
        at = spread((np.cumsum(n_chains) - n_chains) * CHAIN, lengths)
        padded = np.zeros((n_chains.sum() * CHAIN, n_labels), np.float32)
        padded[at] = emissions
        present = np.zeros(len(padded), bool)
        present[at] = True
        chains = padded.reshape(-1, CHAIN, n_labels)
        return forward_backward(chains, self.transitions, present.reshape(-1, CHAIN))[0].reshape(-1, n_labels)[at]


def mean_values(table: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Each word's mean over its features, per label; ``table`` has 0 for padding."""
    values = np.empty((len(features), table.shape[1]), np.float32)
    for at in range(0, len(features), 5000):
        part = features[at : at + 5000]
        values[at : at + 5000] = table[part].sum(axis=1) / np.maximum(1, (part > 0).sum(axis=1))[:, None]
    return values


def usual_features(features: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Log frequency of each feature in each language, less the language's limit.

    A text whose words have a mean below 0 is in another language.  The limit
    lies halfway between texts of the language and those of the most similar
    other one, but below 99 of 100 texts of its own.  Both kinds are judged by
    frequencies they are no part of: those of the other half of the texts.
    """

    def log_frequencies(chosen: np.ndarray) -> np.ndarray:
        counts = np.zeros(shape)
        for label in range(shape[1]):
            read = [texts[i] for i in np.flatnonzero(chosen & (labels == label))]
            words = np.bincount(np.concatenate([np.zeros(0, np.int64), *read]), minlength=len(features))
            counts[:, label] = np.bincount(features.ravel(), np.repeat(words, features.shape[1]), shape[0])
        counts[0] = 0
        logs = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * shape[0]))
        logs[0] = 0
        return logs

    second = np.zeros(len(texts), bool)
    for label in range(shape[1]):
        own = np.flatnonzero(labels == label)
        second[own[len(own) // 2 :]] = True
    levels = np.empty((len(texts), shape[1]))
    for half in (second, ~second):
        values = mean_values(log_frequencies(~half), features)
        for i in np.flatnonzero(half):
            levels[i] = values[texts[i]].mean(axis=0)
    middle = np.array([np.median(levels[labels == label], axis=0) for label in range(shape[1])])
    usual = log_frequencies(np.ones(len(texts), bool))
    for label in range(shape[1]):
        own = middle[label, label]
        foreign = np.delete(middle[:, label], label).max(initial=-np.inf) if shape[1] > 1 else own - FOREIGN_DISTANCE
        usual[1:, label] -= min((own + foreign) / 2, np.quantile(levels[labels == label, label], 0.01))
    return usual.astype(np.float32)


def fit(texts: list[list[str]], languages: list[str], epochs: int = 12, seed: int = 3) -> LanguageCrf:
    """Fit a model on texts (lists of words) of one language each.

    Training chains join stretches of two texts at a random word, so that the
    model sees switches between languages as well as texts without any.
    """
    labels = sorted({language for text, language in zip(texts, languages, strict=True) if text})
    number = {label: i for i, label in enumerate(labels)}
    vocabulary: dict[str, int] = {}
    chains, read = [], []
    for text, language in zip(texts, languages, strict=True):
        if not text:
            continue
        at = np.array([vocabulary.setdefault(word, len(vocabulary)) for word in text], np.int64)
        read.append((at, number[language]))
        chains += [(at[i : i + CHAIN], number[language]) for i in range(0, len(at), CHAIN)]
    if not chains:
        nothing = np.zeros((BUCKETS, 0), np.float32)
        return LanguageCrf([], nothing, np.zeros((0, 0)), np.zeros(0, np.uint64), nothing)
    words = list(vocabulary)
    counts = np.bincount(np.concatenate([at for at, _ in chains]), minlength=len(words))
    lexicon = np.unique(whole_word_keys([w for w, n in zip(words, counts, strict=True) if n >= LEXICON_COUNT] or [""]))
    features = word_features(words, lexicon)
    n_labels = len(labels)
    weights = np.zeros((BUCKETS + len(lexicon), n_labels))
    transitions = np.zeros((n_labels, n_labels))
    squares, move_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        order, partner = random.permutation(len(chains)), random.permutation(len(chains))
        for start in range(0, len(chains), 256):
            batch = [(chains[a], chains[b]) for a, b in zip(order[start : start + 256], partner[start : start + 256], strict=True)]
            at = np.zeros((len(batch), CHAIN), np.int64)
            truth = np.zeros((len(batch), CHAIN), np.int64)
            present = np.zeros((len(batch), CHAIN), bool)
            for row, ((first, label), (second, other)) in enumerate(batch):
                cut = random.integers(1, CHAIN) if random.random() < 0.3 else CHAIN
                first, second = first[:cut], second[: CHAIN - cut]
                n = len(first) + len(second)
                at[row, :n] = np.concatenate([first, second])
                truth[row, :n] = label
                truth[row, len(first) : n] = other
                present[row, :n] = True
            used, inverse = np.unique(at, return_inverse=True)
            emissions = weights[features[used]].sum(axis=1)[inverse].reshape(len(batch), CHAIN, n_labels)
            marginals, expected = forward_backward(emissions, transitions, present)
            error = (np.eye(n_labels)[truth] - marginals) * present[..., None]
            both = present[:, 1:]
            seen = np.zeros_like(transitions)
            np.add.at(seen, (truth[:, :-1][both], truth[:, 1:][both]), 1)
            per_word = np.zeros((len(used), n_labels))
            np.add.at(per_word, inverse.ravel(), error.reshape(-1, n_labels))
            gradient = np.zeros_like(weights)
            np.add.at(gradient, features[used].ravel(), np.repeat(per_word, features.shape[1], axis=0))
            gradient = gradient / len(batch) - 1e-5 * weights
            gradient[0] = 0
            move_gradient = (seen - expected) / len(batch) - 1e-3 * transitions
            squares += gradient**2
            move_squares += move_gradient**2
            weights += 0.1 * gradient / np.sqrt(squares)
            transitions += 0.1 * move_gradient / np.sqrt(move_squares)
    usual = usual_features(features, [at for at, _ in read], np.array([label for _, label in read]), weights.shape)
    return LanguageCrf(labels, weights.astype(np.float32), transitions, lexicon, usual)
