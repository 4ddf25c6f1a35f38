"""The arithmetic that the networks share inside a task.

The batch is always the last axis, so that the rows of one gate are contiguous: sequences are
(time, features, batch). Forward functions return their output and a function that takes the gradient of
that output and gives the gradients of the input and of the weights.
"""

import math
from collections import ChainMap
from collections.abc import Callable, Sequence
from itertools import accumulate, cycle, pairwise

import numpy as np

from tidecast.sources.model_store import Shapes, Tensors

Backward = Callable[[np.ndarray], tuple[np.ndarray | None, Tensors]]
State = tuple[np.ndarray, np.ndarray]

_CACHE_LINE = 64
# For a product with more values, OpenBLAS repacks both factors if the second is a transposed view. A copy costs less.
_SMALL_MATMUL_THRESHOLD = 1200


def initial_tensors(shapes: Shapes, rng: np.random.Generator) -> Tensors:
    """Zero biases and Xavier-uniform weights (Glorot and Bengio, 2010)."""
    tensors = {}
    for name, shape in shapes.items():
        limit = (
            math.sqrt(6 / (sum(shape[:2]) * math.prod(shape[2:])))
            if len(shape) > 1
            else 0
        )
        tensors[name] = rng.uniform(-limit, limit, shape).astype(np.float32)
    return tensors


def flatten(tensors: Tensors, shapes: Shapes) -> np.ndarray:
    """All tensors as one vector, in the order of ``shapes``."""
    return np.concatenate([tensors[name].ravel() for name in shapes])


def unflatten(vector: np.ndarray, shapes: Shapes) -> Tensors:
    """Named views of a vector from ``flatten``. Further axes of it are kept."""
    ends = np.cumsum([math.prod(shape) for shape in shapes.values()])
    parts = zip(shapes.items(), np.split(vector, ends))
    return {
        name: part.reshape(shape + vector.shape[1:]) for (name, shape), part in parts
    }


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def softplus(x: np.ndarray) -> np.ndarray:
    """ln(1 + exp(x))."""
    return np.logaddexp(0, x)


def dropout_mask(
    shape: tuple[int, ...], rate: float, rng: np.random.Generator | None
) -> np.ndarray | float:
    """Factors that zero a share ``rate`` of the values and keep their mean; 1 outside training."""
    if rng is None or not rate:
        return 1.0
    return (
        rng.integers(1 << 16, size=shape, dtype=np.uint16) >= round(rate * (1 << 16))
    ) * np.float32(1 / (1 - rate))


def dense(
    tensors: Tensors, name: str, x: np.ndarray, is_first: bool = False
) -> tuple[np.ndarray, Backward]:
    """The layer ``<name>_w @ x + <name>_b``. A convolution's kernel is applied to its unrolled patches.

    A network's first layer has no use for the gradient of its input, and gives None for it.
    """
    kernel = tensors[f"{name}_w"]
    w = kernel.reshape(len(kernel), -1)
    output = w @ x
    output += tensors[f"{name}_b"][:, None]

    def backward(d_out: np.ndarray) -> tuple[np.ndarray | None, Tensors]:
        gradients = {
            f"{name}_w": (d_out @ x.T).reshape(kernel.shape),
            f"{name}_b": d_out.sum(1),
        }
        return None if is_first else w.T @ d_out, gradients

    return output, backward


def _allocate_aligned_arrays(
    precision: np.dtype, *shapes: tuple[int, ...]
) -> list[np.ndarray]:
    """Unset arrays in one block, which the allocator keeps for the next batch; several would be paged in anew.

    Each starts on a cache line, so that the processor's vector instructions do not straddle two.
    """
    sizes = [math.prod(shape) * precision.itemsize for shape in shapes]
    *starts, end = accumulate((size + -size % _CACHE_LINE for size in sizes), initial=0)
    block = np.empty(end + _CACHE_LINE, np.uint8)
    skipped = -block.ctypes.data % _CACHE_LINE
    return [
        np.ndarray(shape, precision, block, skipped + start)
        for shape, start in zip(shapes, starts)
    ]


def halve_logistic_gates(values: np.ndarray) -> np.ndarray:
    """Halve the blocks i, f and o, but not g, of an LSTM's weights or summed inputs.

    As sigmoid(x) = (1 + tanh(x/2)) / 2, one tanh then activates all four gates.
    """
    blocks = values.reshape(4, -1) * np.array([[0.5], [0.5], [1], [0.5]], values.dtype)
    return blocks.reshape(values.shape)


def lstm_cell(gates: np.ndarray, cell: np.ndarray) -> State:
    """The next hidden and cell state. The halved inputs of the ``gates`` are activated in place."""
    units = len(cell)
    np.tanh(gates, out=gates)
    input_and_forget = gates[: 2 * units]
    output = gates[3 * units :]
    for logistic in (input_and_forget, output):
        logistic *= 0.5
        logistic += 0.5
    cell = (
        input_and_forget[units:] * cell
        + input_and_forget[:units] * gates[2 * units : 3 * units]
    )
    return output * np.tanh(cell), cell


def lstm_cell_gradient(
    gates: np.ndarray,
    previous: np.ndarray,
    cell: np.ndarray,
    d_hidden: np.ndarray,
    d_cell: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """The gradients of the gates' inputs and of the ``previous`` cell state, from those of the new states."""
    i, f, g, o = gates.reshape(4, *cell.shape)
    squashed = np.tanh(cell)
    through_output = d_hidden * o
    of_output = through_output * squashed
    d_cell = d_cell + through_output - of_output * squashed
    admitted = d_cell * i
    d_previous = d_cell * f
    of_input = admitted * g
    d_gates = np.concatenate(
        [of_input, d_previous * previous, admitted + of_input, of_output]
    )
    d_gates *= 1 - gates
    return d_gates, d_previous


class Lstm:
    """The LSTM (Hochreiter and Schmidhuber, 1997) with the tensors ``<prefix>w``, ``<prefix>u``, ``<prefix>b``."""

    def __init__(self, tensors: Tensors, prefix: str = "") -> None:
        self._names = [prefix + name for name in "wub"]
        self.matrix = np.column_stack([tensors[name] for name in self._names])
        self._halved = halve_logistic_gates(self.matrix)
        self.units = len(self.matrix) // 4

    def step(self, x: np.ndarray, state: State) -> State:
        """Advance the hidden and cell state by one input."""
        hidden, cell = state
        seen = np.concatenate([x, hidden, hidden[:1]])
        seen[-1] = 1
        return lstm_cell(self._halved @ seen, cell)

    def tensors_in(self, padded: np.ndarray) -> Tensors:
        """Name the parts of an array whose last columns are laid out like ``matrix``."""
        w, u, b = np.split(
            padded[:, -self.matrix.shape[1] :], [-1 - self.units, -1], axis=1
        )
        return dict(zip(self._names, (w, u, b[:, 0])))


def run_stacked(
    layers: Sequence[Lstm],
    x: np.ndarray,
    masks: Sequence[np.ndarray | float] = (),
    is_training: bool = False,
    context: int = 0,
    fixed_inputs: int = 0,
) -> tuple[np.ndarray, list[State], Backward | None]:
    """Run equally wide LSTMs on top of each other from zero state, multiplying each one's output by its mask.

    Returns the top layer's outputs, every layer's final state and, in training, the backward function. In wave ``w``
    layer ``k`` takes its step ``w - k``, so one array operation advances all layers. With a shard's few windows per
    batch it is the number of such operations, not their size, that takes the time.

    The first ``context`` steps give no outputs. They build up the states, and the gradient flows back through them.
    The first ``fixed_inputs`` features are not learned, and are left out of the input's gradient. The backward
    function reads ``x`` again, so it must not change until then.
    """
    steps, inputs, batch = x.shape
    depth = len(layers)
    units = layers[0].units
    precision = layers[0].matrix.dtype
    width = max(inputs, units)
    waves = steps + depth - 1
    silent = context + depth - 1
    given = slice(width - inputs, width)
    below = slice(width - units, width)
    own = slice(width, -1)
    columns = width + units + 1
    one = np.array(1, precision)
    half = np.array(0.5, precision)

    # States are kept only until the top layer has caught up with the first, so they stay in cache. Training also keeps
    # every wave's gates and cells. The rest follows from those in less time than it takes to fetch it from memory.
    held, n_cells = (waves, waves + 1) if is_training else (1, depth)
    sizes = (
        (depth, columns),
        (held, 4 * units),
        (n_cells, units),
        (4 * units,),
        (units,),
        (units,),
    )
    halved, outputs, tape, work, cells, summed, mask, scratch = (
        _allocate_aligned_arrays(
            precision,
            (depth, 4 * units, columns),
            (steps - context, units, batch),
            *((*size, depth, batch) for size in sizes),
        )
    )
    matrices = np.zeros_like(halved)
    for number, layer in enumerate(layers):
        matrices[number, :, -layer.matrix.shape[1] :] = layer.matrix
        halved[number] = halve_logistic_gates(matrices[number])
        mask[:, number] = masks[number] if number < len(masks) else 1
    tape[...] = cells[0] = 0
    # Views are made ahead and results go into place, as slicing and allocating would cost more than the arithmetic.
    all_seen, cells, by_layer = tape.swapaxes(1, 2), list(cells), summed.swapaxes(0, 1)
    views = list(zip(work, work[:, : 2 * units], *np.split(work, 4, axis=1)))
    slots = zip(
        *map(
            cycle,
            (all_seen, tape[:, given, 0], tape[:, below, 1:], tape[:, own], cells),
        )
    )
    of_lower, of_top = scratch[:, :-1], scratch[:, -1]
    for wave, (now, upcoming), view in zip(range(waves), pairwise(slots), cycle(views)):
        seen, entering, _, _, previous = now
        _, _, passed, hidden, cell = upcoming
        gates, input_and_forget, i, f, g, o = view
        if wave < steps:
            entering[...] = x[wave]
        # A layer that is still waiting for its first step gets no bias either, which keeps its state at 0.
        if wave < 2 * depth:
            seen[:, -1] = (np.arange(depth) <= wave)[:, None]
        np.matmul(halved, seen, by_layer)
        np.tanh(summed, gates)
        for logistic in input_and_forget, o:
            logistic *= half
            logistic += half
        np.multiply(f, previous, cell)
        cell += np.multiply(i, g, scratch)
        np.multiply(o, np.tanh(cell, hidden), hidden)
        np.multiply(hidden, mask, scratch)
        passed[...] = of_lower
        if wave >= silent:
            outputs[wave - silent] = of_top

    def backward(d_out: np.ndarray) -> tuple[np.ndarray, Tensors]:
        shapes = (
            *[halved.mT.shape] * 3,
            *[summed.shape] * 2,
            *[mask.shape] * 3,
            tape.shape[1:],
        )
        (
            transposed,
            d_transposed,
            of_wave,
            d_gates,
            slopes,
            d_passed,
            d_hidden,
            d_cell,
            d_seen,
        ) = _allocate_aligned_arrays(precision, *shapes)
        d_copied, rebuilt, squashed = _allocate_aligned_arrays(
            precision, by_layer.mT.shape, d_seen.shape, mask.shape
        )
        transposed[...] = matrices.mT
        d_transposed[...] = d_passed[...] = d_cell[...] = d_seen[...] = rebuilt[...] = 0
        rebuilt[-1] = 1
        seen = rebuilt.swapaxes(0, 1)
        entering = rebuilt[given, 0]
        passed = rebuilt[below, 1:]
        hidden = rebuilt[own]
        d_x = np.empty((waves, inputs - fixed_inputs, batch), precision)
        d_masked = np.multiply(
            d_out.astype(precision, copy=False), mask[:, -1].copy(), order="C"
        )[:, :, None]
        d_top = [np.zeros_like(d_masked[0])] * silent + list(d_masked)
        d_i, d_f, d_g, d_o = np.split(d_gates, 4)
        learned = given.start + fixed_inputs
        d_given = d_seen[learned:width, 0]
        d_own = d_seen[own]
        d_by_layer = d_gates.swapaxes(0, 1)
        d_by_window = d_by_layer.mT
        is_small = of_wave[0].size <= _SMALL_MATMUL_THRESHOLD
        of_first = transposed[0, learned:-1], d_by_layer[0], d_seen[learned:-1, 0]
        of_upper = (
            transposed[1:, below.start : -1],
            d_by_layer[1:],
            d_seen[below.start : -1, 1:].swapaxes(0, 1),
        )
        np.tanh(cells[waves], squashed)
        for wave in reversed(range(waves)):
            gates, _, i, f, g, o = views[wave]
            if depth > 1:
                d_passed[:, :-1] = d_seen[below, 1:]
                d_passed *= mask
                d_passed[:, -1:] = d_top[wave]
            np.add(d_passed if depth > 1 else d_top[wave], d_own, d_hidden)
            d_hidden *= o
            np.multiply(d_hidden, squashed, d_o)
            d_cell += d_hidden
            d_cell -= np.multiply(d_o, squashed, scratch)
            np.multiply(d_cell, i, d_g)
            d_g += np.multiply(d_g, g, d_i)
            d_cell *= f
            np.multiply(d_cell, cells[wave], d_f)
            d_gates *= np.subtract(one, gates, slopes)
            np.matmul(*of_first)
            if depth > 1:
                np.matmul(*of_upper)
            d_x[wave] = d_given
            # What this wave saw. The squashed cells serve the wave before it too, and before the first they are 0.
            earlier_o = views[wave - 1][-1]
            np.multiply(earlier_o, np.tanh(cells[wave], squashed), hidden)
            if depth > 1:
                np.multiply(hidden, mask, scratch)
                passed[...] = of_lower
            if wave < steps:
                entering[...] = x[wave]
            if wave < depth:
                seen[wave + 1 :, -1] = 0
            if not is_small:
                d_copied[...] = d_by_window
            d_transposed += np.matmul(
                seen, d_by_window if is_small else d_copied, of_wave
            )
        return d_x[:steps], dict(
            ChainMap(*map(Lstm.tensors_in, layers, d_transposed.mT))
        )

    states = [
        (tape[(steps + k) % depth, own, k], cells[(steps + k) % n_cells][:, k])
        for k in range(depth)
    ]
    return outputs, states, backward if is_training else None


def make_lstm_stepper(
    layer: Lstm, state: State, batch: int
) -> Callable[[np.ndarray], np.ndarray]:
    """A function that advances ``batch`` copies of one ``state`` by an input each, and gives their hidden states.

    It computes what ``Lstm.step`` does, but in arrays that stay in cache. Each call overwrites the last one's result.
    """
    units = layer.units
    precision = layer.matrix.dtype
    halved = halve_logistic_gates(layer.matrix)
    seen, gates, cell = _allocate_aligned_arrays(
        precision, *((rows, batch) for rows in (halved.shape[1], 4 * units, units))
    )
    given = seen[: -1 - units]
    hidden = seen[-1 - units : -1]
    half = np.array(0.5, precision)
    input_and_forget, (i, f, g, o) = gates[: 2 * units], np.split(gates, 4)
    hidden[...], cell[...] = state
    seen[-1] = 1

    def advance(x: np.ndarray) -> np.ndarray:
        given[...] = x
        np.tanh(np.matmul(halved, seen, gates), gates)
        for logistic in input_and_forget, o:
            logistic *= half
            logistic += half
        np.add(np.multiply(f, cell, cell), np.multiply(i, g, i), cell)
        return np.multiply(o, np.tanh(cell, hidden), hidden)

    return advance


def _matvec(matrix: np.ndarray, vector: np.ndarray, out: np.ndarray) -> None:
    """Strided vectors are summed in another order, which would let a network's rounding depend on those beside it."""
    out[...] = matrix @ vector.copy()


def gru(
    tensors: Tensors, name: str, x: np.ndarray, is_training: bool = True
) -> tuple[np.ndarray, Backward | None]:
    """The final state of a GRU (Cho et al., 2014) run over a sequence from zero state.

    Only in training are the steps kept for a backward function. Otherwise each one overwrites the last. Several GRUs
    advance by the same array operations if their tensors are stacked and ``x`` is (time, features, network, batch).
    """
    names = [f"{name}_{part}" for part in ("w", "u", "bw", "bu")]
    w, u, bw, bu = (tensors[tensor] for tensor in names)
    (length, inputs, *batch), units = x.shape, u.shape[-1]
    # Four blocks of rows: the input's part of the candidate, the reset and update gates, the state's part.
    gated = slice(units, 3 * units)
    of_state = slice(units, None)
    of_input = (np.arange(3 * units) + units) % (3 * units)
    matrix = np.zeros((*batch[:-1], 4 * units, inputs + units + 1), w.dtype)
    matrix[..., of_input, :inputs] = w
    matrix[..., of_input, -1] = bw
    matrix[..., of_state, inputs:] += np.concatenate([u, bu[..., None]], axis=-1)
    halved = matrix.copy()
    halved[..., gated, :] /= 2
    half = np.array(0.5, w.dtype)
    one = np.array(1, w.dtype)
    product = np.matmul if batch[-1] > 1 else _matvec

    # With [input; state; 1] on the tape, a step needs one matrix product for its input, its state and its bias.
    held = length if is_training else 1
    tape, work = _allocate_aligned_arrays(
        w.dtype, (held + 1, inputs + units + 1, *batch), (held, 5 * units, *batch)
    )
    tape[0] = 0
    tape[:, -1] = 1
    states = tape[:, inputs:-1]
    all_seen = tape.swapaxes(1, -2)
    summed = work[:, : 4 * units].swapaxes(1, -2)
    steps = list(zip(*np.split(work, 5, axis=1)))
    following = states[1:] if is_training else states
    places = cycle(
        zip(
            all_seen, tape[:, :inputs], states, following, summed, work[:, gated], steps
        )
    )
    for value, (seen, given, state, upcoming, blocks, logistic, step) in zip(x, places):
        candidate, reset, update, recalled, kept = step
        given[...] = value
        product(halved, seen, blocks)
        np.tanh(logistic, logistic)
        logistic *= half
        logistic += half
        recalled *= reset
        candidate += recalled
        np.tanh(candidate, candidate)
        np.subtract(state, candidate, kept)
        kept *= update
        np.add(candidate, kept, upcoming)

    def backward(d_state: np.ndarray) -> tuple[np.ndarray, Tensors]:
        d_matrix = np.zeros_like(matrix)
        d_x = np.zeros(x.shape, x.dtype)
        d_blocks = np.empty((4 * units, *batch), w.dtype)
        d_seen = np.empty_like(tape[0])
        d_candidate, d_reset, d_update, d_recalled = np.split(d_blocks, 4)
        d_given = d_seen[:inputs]
        d_earlier = d_seen[inputs:-1]
        transposed = matrix.mT
        d_by_network = d_blocks.swapaxes(0, -2)
        d_seen_by_network = d_seen.swapaxes(0, -2)
        # The gradient fades on its way back, and steps at which it is lost in rounding are skipped.
        negligible = np.abs(d_state).max((0, -1)) * np.finfo(w.dtype).eps
        for t in reversed(range(length)):
            candidate, reset, update, recalled, kept = steps[t]
            carried = d_state * update
            np.subtract(d_state, carried, d_update)
            np.multiply(candidate, candidate, d_candidate)
            np.subtract(one, d_candidate, d_candidate)
            d_candidate *= d_update
            d_update *= kept
            np.multiply(d_candidate, reset, d_recalled)
            np.subtract(d_candidate, d_recalled, d_reset)
            d_reset *= recalled
            d_matrix += d_by_network @ all_seen[t].mT
            product(transposed, d_by_network, d_seen_by_network)
            d_x[t] = d_given
            d_state = np.add(carried, d_earlier, carried)
            if t % 8 == 0:
                has_faded = np.abs(d_state).max((0, -1)) <= negligible
                if has_faded.all():
                    break
                d_state[:, has_faded] = 0
        by_input = d_matrix[..., of_input, :]
        by_state = d_matrix[..., of_state, :]
        parts = (
            by_input[..., :inputs],
            by_state[..., inputs:-1],
            by_input[..., -1],
            by_state[..., -1],
        )
        return d_x, dict(zip(names, parts))

    return following[held - 1], backward if is_training else None
