"""Tests that neural network operations bound their peak memory without changing numerical results."""

import tracemalloc
from functools import partial

import numpy as np
import pytest

from tidecast.models import layers, one_step, training


def measure_peak_memory(func):
    """Call ``func`` and return its result and peak memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_gru_caches_activations_only_in_training():
    rng = np.random.default_rng(0)
    tensors = layers.initial_tensors(
        {"g_w": (30, 4), "g_u": (30, 10), "g_bw": (30,), "g_bu": (30,)}, rng
    )
    x = rng.random((200, 4, 64), np.float32)
    eval_output, peak = measure_peak_memory(
        lambda: layers.gru(tensors, "g", x, is_training=False)[0]
    )
    np.testing.assert_array_equal(eval_output, layers.gru(tensors, "g", x)[0])
    assert peak < x.nbytes / 2


@pytest.mark.parametrize(("depth", "inputs"), [(1, 4), (3, 4), (3, 24)])
def test_stacked_lstms_cache_activations_only_in_training(depth, inputs):
    rng = np.random.default_rng(0)
    layer_shapes = [
        {"w": (64, 16 if i else inputs), "u": (64, 16), "b": (64,)}
        for i in range(depth)
    ]
    stack = [
        layers.Lstm({name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()})
        for shapes in layer_shapes
    ]
    for steps in (1, 2, 5, 400):
        x = rng.random((steps, inputs, 32))
        (eval_output, eval_states, _), peak = measure_peak_memory(
            partial(layers.run_stacked, stack, x)
        )
        train_output, train_states, _ = layers.run_stacked(stack, x, is_training=True)
        np.testing.assert_array_equal(eval_output, train_output)
        np.testing.assert_array_equal(eval_states, train_states)
    assert peak < 1.5 * eval_output.nbytes


def test_buffers_are_cache_line_aligned_and_do_not_overlap():
    arrays = layers._allocate_aligned_arrays(
        np.dtype(np.float32), (3, 7), (1,), (5, 16), (2, 2)
    )
    for i, array in enumerate(arrays):
        array[...] = i
    assert [array.ctypes.data % 64 for array in arrays] == [0] * 4
    assert [set(array.ravel()) for array in arrays] == [{0}, {1}, {2}, {3}]


def test_batched_matvec_is_batch_size_invariant_and_does_not_materialize_products():
    rng = np.random.default_rng(0)
    matrices = rng.random((16, 7, 513), np.float32)
    vectors = rng.random((7, 513), np.float32)
    batched, peak = measure_peak_memory(
        lambda: one_step._batched_matvec(matrices, vectors)
    )
    for n in (1, 2, 5):
        np.testing.assert_array_equal(
            one_step._batched_matvec(matrices[..., :n].copy(), vectors[:, :n].copy()),
            batched[:, :n],
        )
    assert peak < matrices.nbytes


def test_adam_update_uses_at_most_two_temporary_arrays():
    weights, *moments = np.zeros((3, 122, 256), np.float32)
    gradient = np.ones_like(weights)
    steps = np.ones(256, np.float32)
    _, peak = measure_peak_memory(
        lambda: training.adam_update(weights, moments, gradient, steps, 0.5)
    )
    np.testing.assert_allclose(weights, -0.5, rtol=1e-4)
    assert peak < 2.5 * weights.nbytes


def test_average_states_does_not_copy_all_states():
    states = np.random.default_rng(0).random((32, 50_000), np.float32)
    counts = range(1, 33)
    results = [
        {"n_examples": n, "state": state, "metrics": [1.0]}
        for n, state in zip(counts, states)
    ]
    averaged, peak = measure_peak_memory(lambda: training.average_states(results))
    np.testing.assert_array_equal(
        averaged["state"], np.average(states, axis=0, weights=counts).astype(np.float32)
    )
    assert peak < states.nbytes / 4


def make_random_lstm_stack(depth, input_size, rng):
    layer_shapes = [
        {"w": (64, 16 if i else input_size), "u": (64, 16), "b": (64,)}
        for i in range(depth)
    ]
    return [
        layers.Lstm({name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()})
        for shapes in layer_shapes
    ]


@pytest.mark.parametrize("depth", [1, 3])
def test_context_steps_omit_outputs_but_receive_full_gradient(depth):
    rng = np.random.default_rng(0)
    stack = make_random_lstm_stack(depth, 4, rng)
    x = rng.random((96, 4, 8))
    masks = rng.random((depth, 16, 8))
    full_output, _, full_backward = layers.run_stacked(
        stack, x, masks, is_training=True
    )
    horizon_output, _, backward = layers.run_stacked(
        stack, x, masks, is_training=True, context=84
    )
    np.testing.assert_array_equal(horizon_output, full_output[84:])
    full_output[:84] = 0
    np.testing.assert_equal(backward(horizon_output), full_backward(full_output))
    assert backward(horizon_output)[0][0].all()


@pytest.mark.parametrize(("depth", "inputs"), [(1, 4), (3, 4), (3, 24)])
def test_backward_skips_gradients_for_fixed_inputs(depth, inputs):
    rng = np.random.default_rng(0)
    stack = make_random_lstm_stack(depth, inputs, rng)
    x = rng.random((20, inputs, 8))
    d_out = rng.random((20, 16, 8))
    d_all, expected = layers.run_stacked(stack, x, is_training=True)[2](d_out)
    d_learned, gradients = layers.run_stacked(
        stack, x, is_training=True, fixed_inputs=inputs - 2
    )[2](d_out)
    np.testing.assert_allclose(d_learned, d_all[:, -2:], rtol=0, atol=1e-12)
    for name, gradient in expected.items():
        np.testing.assert_allclose(gradients[name], gradient, rtol=0, atol=1e-12)


def test_training_caches_only_gates_and_cell_states():
    rng = np.random.default_rng(0)
    stack = make_random_lstm_stack(3, 4, rng)
    x = rng.random((400, 4, 32))
    (last_output, _, _), peak = measure_peak_memory(
        partial(layers.run_stacked, stack, x, is_training=True, context=len(x) - 1)
    )
    assert peak < 5.5 * last_output.nbytes * len(stack) * len(x)


@pytest.mark.parametrize("batch", [1, 7, 100])
def test_lstm_stepper_matches_step_without_allocating_arrays(batch):
    rng = np.random.default_rng(0)
    (layer,), initial_state = make_random_lstm_stack(1, 4, rng), rng.random((2, 16, 1))
    stepper = layers.make_lstm_stepper(layer, initial_state, batch)
    state = initial_state.repeat(batch, axis=2)
    for x in rng.random((5, 4, batch)):
        hidden, peak = measure_peak_memory(partial(stepper, x))
        state = layer.step(x, state)
        np.testing.assert_allclose(hidden, state[0], rtol=0, atol=1e-14)
        assert peak < 4096
