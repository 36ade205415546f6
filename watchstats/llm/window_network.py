"""A single-hidden-layer network that predicts a token from a fixed context window.

The output layer is a hierarchical softmax (Morin and Bengio, 2005) over a 4-ary Huffman tree, so a
token is about six branches from the root. The network encodes a window as a context vector. Each
internal node multiplies it element-wise by its own node vector, and a shared matrix projects the
product to branch logits. Every token's probability therefore depends on its context.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise, starmap
from typing import NamedTuple

import numpy as np

BRANCH_BITS = 2
BRANCHING_FACTOR = 1 << BRANCH_BITS
EMBEDDING_DIM = 8
HIDDEN_DIM = 16
BATCH_SIZE = 4096
LEARNING_RATE = 0.2

# Probability assigned to a branch with no tokens, to avoid log(0).
_EPSILON = 1e-12
# Logits up to this magnitude can be exponentiated in float32 without subtracting the maximum.
_MAX_SAFE_LOGIT = 80


class TokenPaths(NamedTuple):
    """Tree paths for a batch of tokens, stored level by level from the deepest to the root.

    A step is encoded as `node_id * BRANCHING_FACTOR + branch`, and `steps` is sorted ascending.
    Level `i` has one step for each of the first `sizes[i]` tokens in `order`.
    """

    order: np.ndarray
    sizes: list[int]
    steps: np.ndarray

    def per_step(self, rows: np.ndarray) -> np.ndarray:
        """Expand per-token rows, sorted by `order`, to one row per path step."""
        return np.concatenate([rows[:size] for size in self.sizes])

    def per_token(self, rows: np.ndarray) -> np.ndarray:
        """Sum per-step rows for each token in `order`. Modifies `rows` in place."""
        levels = [
            rows[start:end]
            for start, end in pairwise(accumulate(self.sizes, initial=0))
        ]
        for lower, upper in pairwise(levels):
            upper[: len(lower)] += lower
        return levels[-1]


class HuffmanTree:
    """A canonical Huffman tree built from token counts. `odds` holds each branch's log prior.

    Each level stores its internal nodes before its leaves. Once tokens are sorted, those below any
    node or level are contiguous, so slicing can replace index lookups.
    """

    def __init__(self, counts: np.ndarray):
        weights = np.pad(counts, (0, (1 - len(counts)) % (BRANCHING_FACTOR - 1)))
        depths = _huffman_depths(weights)
        levels = []
        node_weights = weights[:0]
        self.tokens = len(counts)
        self._last_steps = np.empty(len(weights), np.intp)
        for depth in range(depths.max(), 0, -1):
            leaves = np.flatnonzero(depths == depth)
            self._last_steps[leaves] = (
                sum(map(len, levels)) + len(node_weights) + np.arange(len(leaves))
            )
            levels.append(np.append(node_weights, weights[leaves]))
            node_weights = levels[-1].reshape(-1, BRANCHING_FACTOR).sum(1)
        self._level_starts = list(accumulate(map(len, levels), initial=0))
        child_weights = np.concatenate(levels).reshape(-1, BRANCHING_FACTOR)
        self.odds = np.log(
            child_weights / child_weights.sum(1, keepdims=True) + _EPSILON
        ).astype(np.float32)

    def paths(self, tokens: np.ndarray) -> TokenPaths:
        packed = np.sort(self._last_steps.take(tokens) << 32 | np.arange(len(tokens)))
        leaf_steps = packed >> 32
        levels = []
        parent_steps = packed[:0]
        level_sizes = leaf_steps.searchsorted(self._level_starts[1:]).tolist()
        for (start, end), size in zip(pairwise(self._level_starts), level_sizes):
            levels.append(
                np.concatenate([parent_steps, leaf_steps[len(parent_steps) : size]])
            )
            parent_steps = (levels[-1] >> BRANCH_BITS) + (
                end - start // BRANCHING_FACTOR
            )
        return TokenPaths(packed & 0xFFFFFFFF, level_sizes, np.concatenate(levels))


@dataclass(frozen=True)
class WindowNetwork:
    """A network with all parameters in one matrix: embeddings, node vectors, then dense layers.

    An Adagrad step updates only the rows used by its batch, so its cost does not grow with the
    vocabulary. `scales` holds the square root of each row's accumulated squared gradients. The
    last embedding is padding for positions outside the text.
    """

    window: int
    tree: HuffmanTree
    rows: np.ndarray
    scales: np.ndarray

    @classmethod
    def untrained(cls, window: int, counts: np.ndarray) -> WindowNetwork:
        """Initialize a network that approximates the unigram distribution for any context."""
        tree = HuffmanTree(counts)
        num_rows = (
            len(counts)
            + 1
            + len(tree.odds)
            + (window + 1) * HIDDEN_DIM
            + BRANCHING_FACTOR
        )
        rows = (
            np.random.default_rng(0).standard_normal(
                (num_rows, EMBEDDING_DIM), np.float32
            )
            / 10
        )
        # Initialize the branch weights from a Hadamard matrix so that they are orthogonal.
        rows[-BRANCHING_FACTOR:] = (
            0.5
            - np.bitwise_count(
                np.arange(BRANCHING_FACTOR)[:, None] & np.arange(EMBEDDING_DIM)
            )
            % 2
        )
        return cls(window, tree, rows, np.ones(len(rows), np.float32))

    def copy(self) -> WindowNetwork:
        return replace(self, rows=self.rows.copy(), scales=self.scales.copy())

    @cached_property
    def layers(self) -> tuple[slice, ...]:
        """Row slices for the embeddings, node vectors, and hidden, context and output weights."""
        sizes = (
            self.tree.tokens + 1,
            len(self.tree.odds),
            self.window * HIDDEN_DIM,
            HIDDEN_DIM,
            BRANCHING_FACTOR,
        )
        return tuple(starmap(slice, pairwise(accumulate(sizes, initial=0))))

    def log_chances(self, windows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token given its context window."""
        result = np.empty(len(tokens))
        for start in range(0, len(tokens), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            paths = self.tree.paths(tokens[batch])
            logits = self._forward(windows[batch].take(paths.order, 0), paths)[-1]
            log_probs = logits.take(_branch_logit_indices(paths))
            log_probs -= np.log(_row_sums(np.exp(logits, out=logits)))
            result[batch][paths.order] = paths.per_token(log_probs.astype(float))
        return result

    def learn(self, windows: np.ndarray, tokens: np.ndarray) -> None:
        """Train in place for one epoch. Batches are strided so that each spans the whole input."""
        num_batches = -(-len(tokens) // BATCH_SIZE)
        row_dtype = np.dtype((np.void, self.rows.strides[0]))
        for batch_index in range(num_batches):
            batch = np.arange(batch_index, len(tokens), num_batches)
            row_ids, grads = self.slopes(windows.take(batch, 0), tokens.take(batch))
            mean_squares = _row_sums(grads * grads) / EMBEDDING_DIM
            self.scales[row_ids] = scales = np.sqrt(
                np.square(self.scales.take(row_ids)) + mean_squares
            )
            grads *= _repeat_column(-LEARNING_RATE / scales, EMBEDDING_DIM)
            grads += self.rows.take(row_ids, 0)
            self.rows.view(row_dtype).put(row_ids, grads.view(row_dtype))

    def slopes(
        self, windows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the parameter rows used and the summed loss's gradient for each."""
        embeddings, _, w_hidden, w_context, w_output = (
            self.rows[layer] for layer in self.layers
        )
        paths = self.tree.paths(tokens)
        windows = windows.take(paths.order, 0)
        embedded, hidden, contexts, node_vectors, products, logits = self._forward(
            windows, paths
        )
        grad_logits = np.exp(logits, out=logits)
        grad_logits *= _repeat_column(1 / _row_sums(grad_logits), BRANCHING_FACTOR)
        grad_logits.reshape(-1)[_branch_logit_indices(paths)] -= 1
        grad_w_output = grad_logits.T @ products
        grad_products = np.matmul(grad_logits, w_output, out=products)
        grad_contexts = paths.per_token(
            np.multiply(grad_products, node_vectors, out=node_vectors)
        )
        grad_node_vectors = np.multiply(grad_products, contexts, out=contexts)
        grad_hidden = grad_contexts @ w_context.T
        grad_hidden *= hidden > 0
        grad_embedded = (grad_hidden @ w_hidden.reshape(-1, HIDDEN_DIM).T).reshape(
            -1, EMBEDDING_DIM
        )

        token_ids, inverse_indices = _numbered(windows.ravel(), len(embeddings))
        node_ids, grad_nodes = _sum_by_sorted_group(
            paths.steps >> BRANCH_BITS, grad_node_vectors
        )
        dense_grads = embedded.T @ grad_hidden, hidden.T @ grad_contexts, grad_w_output
        row_ids = (
            token_ids,
            node_ids + len(embeddings),
            np.arange(self.layers[2].start, len(self.rows)),
        )
        grads = (
            _sum_by_group(inverse_indices, grad_embedded, len(token_ids)),
            grad_nodes,
            *dense_grads,
        )
        return np.concatenate(row_ids), np.concatenate(grads, axis=None).reshape(
            -1, EMBEDDING_DIM
        )

    def _forward(self, windows: np.ndarray, paths: TokenPaths) -> tuple:
        """Return per-example activations and per-step contexts, node vectors, products and logits."""
        embeddings, node_vectors, w_hidden, w_context, w_output = (
            self.rows[layer] for layer in self.layers
        )
        embedded = embeddings.take(windows, 0).reshape(len(windows), -1)
        hidden = embedded @ w_hidden.reshape(-1, HIDDEN_DIM)
        node_ids = paths.steps >> BRANCH_BITS
        hidden *= hidden > 0
        contexts = paths.per_step(hidden @ w_context)
        node_vectors = node_vectors.take(node_ids, 0)
        products = contexts * node_vectors
        logits = products @ w_output.T.copy()
        logits += self.tree.odds.take(node_ids, 0)
        if logits.max() > _MAX_SAFE_LOGIT or logits.min() < -_MAX_SAFE_LOGIT:
            logits -= logits.max(1, keepdims=True)
        return embedded, hidden, contexts, node_vectors, products, logits


def _huffman_depths(weights: np.ndarray) -> np.ndarray:
    """Return each leaf's depth in the tree built by repeatedly merging the lowest-weight nodes."""
    heap = [(weight, node) for node, weight in enumerate(weights.tolist())]
    children = []
    heapify(heap)
    while len(heap) > 1:
        child_weights, nodes = zip(*(heappop(heap) for _ in range(BRANCHING_FACTOR)))
        heappush(heap, (sum(child_weights), len(weights) + len(children)))
        children.append(nodes)
    depths = [0] * (len(weights) + len(children))
    for parent in reversed(range(len(children))):
        for node in children[parent]:
            depths[node] = depths[len(weights) + parent] + 1
    return np.array(depths[: len(weights)])


def _branch_logit_indices(paths: TokenPaths) -> np.ndarray:
    """Return the index of each step's branch in the flattened logits."""
    return np.arange(0, len(paths.steps) * BRANCHING_FACTOR, BRANCHING_FACTOR) + (
        paths.steps & (BRANCHING_FACTOR - 1)
    )


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _repeat_column(column: np.ndarray, width: int) -> np.ndarray:
    """Repeat a column `width` times. NumPy is slow to broadcast along rows this short."""
    return column.repeat(width).reshape(-1, width)


def _numbered(ids: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique `ids` and their inverse indices. All ids must be less than `limit`."""
    lookup = np.empty(limit, np.int32)
    positions = np.arange(len(ids), dtype=np.int32)
    lookup[ids] = positions
    unique_ids = ids.take(np.flatnonzero(lookup.take(ids) == positions))
    lookup[unique_ids] = positions[: len(unique_ids)]
    return unique_ids, lookup.take(ids).astype(np.intp)


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum rows by group, viewing them as complex numbers to add two columns at a time."""
    sums = np.zeros((num_groups, EMBEDDING_DIM), rows.dtype)
    complex_dtype = np.result_type(rows, np.complex64)
    for total, column in zip(sums.view(complex_dtype).T, rows.view(complex_dtype).T):
        np.add.at(total, groups, column)
    return sums


def _sum_by_sorted_group(
    groups: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique group keys and the sum of each group's rows. `groups` must be sorted."""
    starts = np.append(0, np.flatnonzero(groups[1:] != groups[:-1]) + 1)
    sums = np.empty((len(starts), EMBEDDING_DIM), rows.dtype)
    complex_dtype = np.result_type(rows, np.complex64)
    for total, column in zip(sums.view(complex_dtype).T, rows.view(complex_dtype).T):
        np.add.reduceat(column, starts, out=total)
    return groups.take(starts), sums
