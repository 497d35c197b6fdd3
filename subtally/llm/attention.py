"""A single causal self-attention layer and feed-forward layer, implemented in NumPy."""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    n_inputs: int, n_outputs: int, context_size: int, dim: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "token": (n_inputs, dim),
        "place": (context_size, dim),
        "output": (dim, n_outputs),
    }
    shapes |= dict.fromkeys(("query_key", "value", "expand", "contract"), (dim, dim))
    weights = {name: rng.normal(0, 0.1, shape) for name, shape in shapes.items()}
    weights["bias"] = np.zeros(n_outputs)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _matmul(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``values @ matrix`` as a single 2-D product instead of one per window."""
    return (values.reshape(-1, values.shape[-1]) @ matrix).reshape(
        *values.shape[:-1], -1
    )


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    """Exponentiate in place. Clipping avoids overflow far more cheaply than using row maxima."""
    return np.exp(np.clip(logits, -40, 40, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    return _matmul(values, np.ones((values.shape[-1], 1), values.dtype))


def _forward(weights: Weights, windows: np.ndarray, start: int) -> tuple:
    """Run the forward pass for positions from ``start`` onwards.

    Returns the exponentiated next-token logits, without the bias, and the intermediate activations.
    """
    embedded = weights["token"].take(windows, axis=0) + weights["place"]
    # Unscaled scores saturate early in training, after which attention stops learning.
    queries = _matmul(
        embedded[:, start:], weights["query_key"] / embedded.shape[-1] ** 0.5
    )
    attention = _clipped_exp(queries @ embedded.swapaxes(1, 2))
    attention *= np.tri(windows.shape[1], dtype=attention.dtype)[start:]
    attention /= _row_sums(attention)
    context = attention @ embedded
    attended = embedded[:, start:] + _matmul(context, weights["value"])
    hidden = np.maximum(_matmul(attended, weights["expand"]), 0)
    state = attended + _matmul(hidden, weights["contract"])
    exp_logits = _clipped_exp(_matmul(state, weights["output"]))
    return exp_logits, (embedded, queries, attention, context, attended, hidden, state)


def log10_probabilities(
    weights: Weights, windows: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each target token.

    ``targets`` holds the next token for the last positions of each window. Earlier positions only
    provide context.
    """
    exp_logits, _ = _forward(weights, windows, windows.shape[1] - targets.shape[1])
    exp_logits = exp_logits.reshape(targets.size, -1)
    prior = np.exp(weights["bias"])
    ids = targets.ravel()
    target_scores = (
        exp_logits.take(np.arange(0, exp_logits.size, len(prior)) + ids) * prior[ids]
    )
    return np.log10(target_scores / (exp_logits @ prior)).reshape(targets.shape)


def compute_gradients(
    weights: Weights, windows: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
) -> Weights:
    """Return the gradients of the mean cross-entropy over positions where ``loss_mask`` is true."""
    exp_logits, (embedded, queries, attention, context, attended, hidden, state) = (
        _forward(weights, windows, 0)
    )
    exp_logits *= np.exp(weights["bias"])
    d_logits = exp_logits / _row_sums(exp_logits)
    d_logits[(*np.indices(targets.shape), targets)] -= 1
    d_logits *= (loss_mask / max(loss_mask.sum(), 1)).astype(exp_logits.dtype)[
        ..., None
    ]
    d_state = _matmul(d_logits, weights["output"].T)
    d_hidden = _matmul(d_state, weights["contract"].T) * (hidden > 0)
    d_attended = d_state + _matmul(d_hidden, weights["expand"].T)
    d_context = _matmul(d_attended, weights["value"].T)
    d_attention = d_context @ embedded.swapaxes(1, 2)
    d_scores = attention * (d_attention - _row_sums(d_attention * attention))
    d_queries = d_scores @ embedded / embedded.shape[-1] ** 0.5
    d_embedded = d_attended + _matmul(d_queries, weights["query_key"].T)
    d_embedded += (
        attention.swapaxes(1, 2) @ d_context + d_scores.swapaxes(1, 2) @ queries
    )
    d_token = np.zeros_like(weights["token"])
    dim = embedded.shape[-1]
    # NumPy's scatter-add is much faster along one axis than along two.
    flat_indices = windows[..., None] * dim + np.arange(dim)
    np.add.at(d_token.reshape(-1), flat_indices.ravel(), d_embedded.ravel())
    layers = {
        "output": (state, d_logits),
        "contract": (hidden, d_state),
        "expand": (attended, d_hidden),
        "value": (context, d_attended),
        "query_key": (embedded, d_queries),
    }
    grads = {
        name: np.tensordot(*operands, ((0, 1), (0, 1)))
        for name, operands in layers.items()
    }
    return grads | {
        "token": d_token,
        "place": d_embedded.sum(0),
        "bias": d_logits.sum((0, 1)),
    }


def flatten_weights(weights: Weights) -> np.ndarray:
    """Concatenate all weights into a new vector, ordered by name."""
    return np.concatenate([weights[name].ravel() for name in sorted(weights)])


def unflatten_weights(vector: np.ndarray, template: Weights) -> Weights:
    """Invert ``flatten_weights``, returning views of ``vector`` shaped like ``template``."""
    names = sorted(template)
    parts = np.split(vector, np.cumsum([template[name].size for name in names[:-1]]))
    return {
        name: part.reshape(template[name].shape) for name, part in zip(names, parts)
    }


def fit(
    weights: Weights,
    examples: tuple[np.ndarray, np.ndarray, np.ndarray],
    min_steps: int,
    rng: np.random.Generator,
    progress: tuple[float, float] = (0, 1),
    batch_size: int = 48,
    learning_rate: float = 0.02,
) -> Weights:
    """Train with Adam on shuffled windows, targets and loss masks, and return the new weights.

    Runs full epochs until at least ``min_steps`` steps have been taken. The learning rate decays
    linearly to zero over the whole training run; ``progress`` gives the start and end of this call
    as fractions of that run.
    """
    n_examples = len(examples[0])
    epoch_steps = -(-n_examples // batch_size)
    orders = (
        rng.permutation(n_examples) for _ in range(max(1, -(-min_steps // epoch_steps)))
    )
    batches = [
        batch for order in orders for batch in np.array_split(order, epoch_steps)
    ]
    lr_schedule = learning_rate * (
        1 - np.linspace(*progress, len(batches), endpoint=False)
    )
    params = flatten_weights(weights)
    weights = unflatten_weights(params, weights)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step, (batch, lr) in enumerate(zip(batches, lr_schedule.tolist()), 1):
        grad = flatten_weights(
            compute_gradients(weights, *(array[batch] for array in examples))
        )
        # Keep the moments of unused inputs from decaying into subnormal floats, which are slow.
        grad += 1e-16
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.01 * (grad * grad - moment2)
        bias_corrected_lr = lr * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        params -= bias_corrected_lr * moment1 / (np.sqrt(moment2) + 1e-8)
    return weights
