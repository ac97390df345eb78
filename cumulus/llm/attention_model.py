"""A small causal self-attention model over subword ids, in numpy.

Texts are laid out in blocks. The positions of a block see their own block up
to themselves and the whole block before it, so windows overlap by a block and
each token is scored once. The model predicts the class of the next token:
frequent ids have a class of their own, the others share classes. Inside a
class, ids are told apart by how often they follow the token before them in the
training texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 16
WIDTH = 16
CLASSES = 64
#: Ids that share no class.
OWN_CLASSES = 48
#: Ids with an embedding of their own; the others use that of their class.
EMBEDDED = 2048
#: The most frequent ids, whose pairs are counted.
PAIRED = 3072
#: Weight of an id's share of its class against pair counts.
PRIOR = 8.0
BLOCKS_AT_ONCE = 128
#: More than the arrays of one training step take.
STEP_BYTES = 12 << 20
#: Exponent of positions that are not visible: next to nothing, without leaving normal 32-bit numbers.
UNSEEN = np.float32(-80)
#: Exponents stay below this, which keeps 32-bit sums finite.
LARGEST = 60.0

_query, _key = np.arange(BLOCK)[:, None], np.arange(2 * BLOCK)[None, :] - BLOCK
HIDDEN = _key > _query
DISTANCE = np.maximum(_query - _key, 0)


@dataclass
class Vocabulary:
    """Rank, class, input row and log10 share of its class for each id; the last id is the end of a text."""

    rank_of: np.ndarray
    class_of: np.ndarray
    row_of: np.ndarray
    log_share: np.ndarray
    #: log10 share of its class for each paired id, by the rank of the id before it.
    pair_share: np.ndarray | None = None
    #: What the shares of all other ids lose to paired ones, by the same rank and by class.
    other_share: np.ndarray | None = None

    @classmethod
    def of(cls, counts: np.ndarray) -> Vocabulary:
        """From how often each id occurs in the training texts."""
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), np.int32)
        rank[order] = np.arange(len(counts))
        class_of = np.where(rank < OWN_CLASSES, rank, OWN_CLASSES + rank % (CLASSES - OWN_CLASSES))
        totals = np.bincount(class_of, counts + 1.0, minlength=CLASSES)
        rows = np.where(rank < EMBEDDED, rank, EMBEDDED + class_of).astype(np.uint16)
        return cls(rank, class_of.astype(np.int16), rows, np.log10((counts + 1.0) / totals[class_of]).astype(np.float32))

    def pairs(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of each neighbouring pair of frequent ids, the ends of texts included."""
        end = len(self.rank_of) - 1
        ranks = self.rank_of[np.insert(ids, bounds, end)].astype(np.int64)
        left, right = ranks[:-1], ranks[1:]
        return (left * PAIRED + right)[(left < PAIRED) & (right < PAIRED)]

    def count_pairs(self, total: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Add the pairs of some texts to ``total``, in place: another array of all pairs would take more memory than all else."""
        np.add.at(total, self.pairs(ids, bounds), total.dtype.type(1))

    def learn_pairs(self, counts: np.ndarray) -> None:
        """From how often each pair occurs."""
        by_rank = np.argsort(self.rank_of)[:PAIRED]
        kind, share = self.class_of[by_rank], 10.0 ** self.log_share[by_rank]
        n = np.zeros((PAIRED, PAIRED), np.float32)
        n.ravel()[:] = counts
        in_class = np.stack([np.bincount(kind, row[: len(kind)], minlength=CLASSES) for row in n]) + PRIOR
        self.pair_share = np.zeros((PAIRED, PAIRED), np.float32)
        for left in range(PAIRED):
            self.pair_share[left, : len(kind)] = np.log10((n[left, : len(kind)] + PRIOR * share) / in_class[left, kind])
        self.other_share = np.concatenate([np.log10(PRIOR / in_class), np.zeros((1, CLASSES))]).astype(np.float32)

    def shares(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """log10 probability of ids inside their classes."""
        left, right = np.minimum(self.rank_of[before], PAIRED), self.rank_of[ids]
        out = self.log_share[ids] + self.other_share[left, self.class_of[ids]]
        both = np.flatnonzero((left < PAIRED) & (right < PAIRED))
        out[both] = self.pair_share[left[both], right[both]]
        return out


def new_weights(seed: int = 7) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    shape = {"embed": (EMBEDDED + CLASSES, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES)}
    weights = {k: random.normal(0, 0.3, s).astype(np.float32) for k, s in shape.items()}
    return weights | {"near": np.linspace(0, -2, 2 * BLOCK, dtype=np.float32), "bias": np.zeros(CLASSES, np.float32)}


def blocks(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, ...]:
    """Inputs, targets (-1 for padding), whether a block begins a text, and the text of each block."""
    sizes = np.diff(bounds) + 1
    n = -(-sizes // BLOCK)
    at = (np.cumsum(n) - n) * BLOCK
    inputs, targets = np.full(int(n.sum()) * BLOCK, end, np.int64), np.full(int(n.sum()) * BLOCK, -1, np.int64)
    where = np.arange(len(ids)) + np.repeat(at - bounds[:-1], np.diff(bounds))
    targets[where], inputs[where + 1 - (where + 1 == len(inputs))] = ids, ids
    inputs[at], targets[at + sizes - 1] = end, end
    first = np.zeros(int(n.sum()), bool)
    first[at // BLOCK] = True
    return inputs.reshape(-1, BLOCK), targets.reshape(-1, BLOCK), first, np.repeat(np.arange(len(n)), n)


def exponentials(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of each row and their sum. Rows move by their largest number only if a sum would leave the range of numbers."""
    one = np.ones(x.shape[-1], x.dtype)
    with np.errstate(over="ignore"):
        found = np.exp(x)
        total = found.reshape(-1, len(one)) @ one
    if not (total.min() > 1e-20 and total.max() < 1e20):
        found = np.exp(x - x.max(-1, keepdims=True))
        total = found.reshape(-1, len(one)) @ one
    return found, total


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right`` for many short rows, block by block, which is quicker."""
    left, right = (x.reshape(-1, BLOCK * (4 if len(x) % (4 * BLOCK) == 0 else 1), x.shape[-1]) for x in (left, right))
    return (left.transpose(0, 2, 1) @ right).sum(0)


def excess(left: np.ndarray, right: np.ndarray, added: np.ndarray) -> np.float32:
    """How far products of the rows of two arrays, with something added, can pass the largest exponent."""
    longest = [float(np.sqrt((x * x).sum(-1).max())) for x in (left, right)]
    return np.float32(max(0.0, longest[0] * longest[1] + float(added.max()) - LARGEST))


def text_scores(w: dict[str, np.ndarray], vocabulary: Vocabulary, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 probability of each text, its end included."""
    inputs, targets, first, text = blocks(ids, bounds, len(vocabulary.class_of) - 1)
    out, rows = np.zeros(len(inputs)), vocabulary.row_of[inputs]
    embed, query = w["embed"], w["query"] / np.float32(WIDTH**0.5)
    near = np.where(HIDDEN, UNSEEN, w["near"][DISTANCE] - excess(embed @ query, embed @ w["key"], w["near"]))
    state = np.abs(embed) + np.abs(embed @ w["value"]).max(0)
    bias, one = w["bias"] - excess(state, w["out"].T, w["bias"]), np.ones(CLASSES, np.float32)
    for i in range(0, len(inputs), BLOCKS_AT_ONCE):
        j = min(i + BLOCKS_AT_ONCE, len(inputs))
        # The first of these blocks only lends its keys and values to the next one.
        e = embed.take(np.concatenate([rows[i - 1 : i] if i else rows[:1], rows[i:j]]), 0)
        key, value = (np.concatenate([x[:-1], x[1:]], axis=1) for x in (e @ w["key"], e @ w["value"]))
        e = e[1:]
        a = (e @ query) @ np.ascontiguousarray(key.transpose(0, 2, 1))
        a += near
        a[first[i:j], :, :BLOCK] = UNSEEN
        np.exp(a, out=a)
        h = a @ value
        h /= (a @ one[: 2 * BLOCK])[..., None]
        h += e
        logits = h.reshape(-1, WIDTH) @ w["out"]
        logits += bias
        wanted = targets[i:j].ravel()
        chosen = logits[np.arange(len(wanted)), vocabulary.class_of[wanted]]
        np.exp(logits, out=logits)
        score = (chosen - np.log(logits @ one)) * np.float32(np.log10(np.e)) + vocabulary.shares(inputs[i:j].ravel(), wanted)
        out[i:j] = np.where(wanted < 0, 0, score).reshape(-1, BLOCK).sum(1, dtype=np.float64)
    return np.bincount(text, out, minlength=len(bounds) - 1)


def gradients(w: dict[str, np.ndarray], vocabulary: Vocabulary, inputs: np.ndarray, targets: np.ndarray, first: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss of all blocks but the first, which only lends its keys and values to the next one, and its gradient.

    Every block's keys and values are computed once, for itself and for the block after it.
    """
    rows, count = vocabulary.row_of[inputs].ravel(), len(inputs) - 1
    flat = lambda x: x.reshape(-1, x.shape[-1])
    cut = lambda x: x.reshape(-1, BLOCK, x.shape[-1])
    with_earlier = lambda x: np.concatenate([x[:-1], x[1:]], axis=1)
    turned = lambda x: np.ascontiguousarray(x.transpose(0, 2, 1))
    e2, out = w["embed"].take(rows, 0), w["out"]
    root = e2.dtype.type(WIDTH**0.5)
    e, query = e2[BLOCK:], w["query"] / root
    q, k, v = cut(e @ query), with_earlier(cut(e2 @ w["key"])), with_earlier(cut(e2 @ w["value"]))
    a = q @ turned(k)
    # Shares of hidden positions are 0: next to nothing would become numbers too small to be multiplied quickly.
    a += np.where(HIDDEN, -np.float32(np.inf), w["near"][DISTANCE])
    a[first, :, :BLOCK] = -np.inf
    a, total = exponentials(a)
    # Rows are divided by their sums where they are narrow: before and after products, not as shares.
    part = (1 / total)[:, None]
    seen = flat(a @ v)
    seen *= part
    h = e + seen
    logits = h @ out
    logits += w["bias"]
    p, total = exponentials(logits)
    wanted = targets.ravel()
    real = np.flatnonzero(wanted >= 0)
    n = max(1, len(real))
    at = real, vocabulary.class_of[wanted[real]]
    chosen = p[at]
    loss = -float(np.log(np.maximum(chosen / total[real], 1e-12)).mean())
    p[at] = chosen - total[real]
    weight = ((wanted >= 0) / (n * total)).astype(p.dtype)
    g = {"out": product(h * weight[:, None], p), "bias": weight @ p}
    dh = p @ out.T
    dh *= weight[:, None]
    ds = dh * part
    dv, da = a.transpose(0, 2, 1) @ cut(ds), cut(ds) @ turned(v)
    da -= np.einsum("ij,ij->i", ds, seen).reshape(-1, BLOCK, 1)
    da *= a
    g["near"] = np.bincount(DISTANCE.ravel(), da.sum(0).ravel(), minlength=2 * BLOCK).astype(np.float32)
    dq = flat(da @ k)

    def of_blocks(d: np.ndarray) -> np.ndarray:
        """What a block's keys or values get from its own positions and from those of the next block."""
        total = np.zeros((count + 1, BLOCK, WIDTH), d.dtype)
        total[1:] = d[:, BLOCK:]
        total[:-1] += d[:, :BLOCK]
        return flat(total)

    dk, dv = of_blocks(da.transpose(0, 2, 1) @ q), of_blocks(dv)
    g |= {"query": product(e, dq) / root, "key": product(e2, dk), "value": product(e2, dv)}
    de = dk @ w["key"].T
    de += dv @ w["value"].T
    de[BLOCK:] += dh
    de[BLOCK:] += dq @ query.T
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    start = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    g["embed"] = np.zeros_like(w["embed"])
    g["embed"][rows[start]] = np.add.reduceat(de.take(order, 0), start, axis=0)
    return loss, g


def train(w: dict[str, np.ndarray], vocabulary: Vocabulary, texts, rate: float = 0.01, batch: int = 256) -> tuple[dict[str, np.ndarray], float, int]:
    """Adam steps over all blocks of (ids, bounds) pairs; the mean loss and the number of steps."""
    # Freeing a large array once makes the C library keep freed memory up to its size, instead of fetching it anew for each step.
    np.empty(STEP_BYTES, np.uint8)
    w = {k: v.copy() for k, v in w.items()}
    m, s = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    steps, total, rest = 0, 0.0, None

    def step(part):
        nonlocal steps, total
        inputs, targets, first = part
        loss, g = gradients(w, vocabulary, inputs, targets[1:], first[1:])
        steps, total = steps + 1, total + loss
        for k, x in g.items():
            m[k] += 0.1 * (x - m[k])
            s[k] += 0.01 * (x * x - s[k])
            w[k] -= np.float32(rate) * (m[k] / (1 - 0.9**steps)) / (np.sqrt(s[k] / (1 - 0.99**steps)) + 1e-6)
    for ids, bounds in texts:
        part = blocks(ids, bounds, len(vocabulary.class_of) - 1)[:3]
        # The first block of each step has been learned from and goes before the next ones.
        rest = [np.concatenate([x[:1], x]) for x in part] if rest is None else [np.concatenate(x) for x in zip(rest, part, strict=True)]
        while len(rest[0]) > batch:
            step([x[: batch + 1] for x in rest])
            rest = [x[batch:] for x in rest]
    if rest is not None and len(rest[0]) > 1:
        step(rest)
    return w, total / max(1, steps), steps
