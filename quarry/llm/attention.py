"""A small causal self-attention model over subword symbols, written in numpy.

A text is a row of symbols with an end symbol after it. It is read in windows
that overlap: the first ``CONTEXT`` symbols of a window are only looked at, and
each of the next ``STEP`` predicts the symbol after it, so that every symbol of
the text is predicted once. A symbol weighs all earlier ones by content and by
distance, and knows itself and the two before it directly.

Symbols stand in classes of equal size. The chance of a symbol is that of its
class times its own within the class, which costs two short sums in place of one
over all symbols.
"""

from __future__ import annotations

import numpy as np

CLASSES = 32  # of as many symbols each
SYMBOLS = CLASSES * CLASSES
OTHER, END, BEGIN = 0, 1, SYMBOLS  # BEGIN stands before every text and is never predicted
CONTEXT, STEP = 16, 32
WINDOW = CONTEXT + STEP

_SIZE, _HIDDEN = 16, 48
_RECENT = ("last", "second", "third")
_NONE = np.float32(-1e9)

Params = dict[str, np.ndarray]

_DISTANCE = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)
_AHEAD = _DISTANCE < 0


def new_params(seed: int = 5) -> Params:
    """Random weights before any training."""
    random = np.random.default_rng(seed)

    def small(*shape: int, deviation: float) -> np.ndarray:
        return random.normal(0, deviation, shape).astype(np.float32)

    return {
        **{name: small(SYMBOLS + 1, _SIZE, deviation=0.5) for name in ("query", "key", "value")},
        "near": np.zeros(WINDOW, np.float32),
        "found": small(_SIZE, _HIDDEN, deviation=0.25),
        **{name: small(SYMBOLS + 1, _HIDDEN, deviation=0.4) for name in _RECENT},
        "shift": np.zeros(_HIDDEN, np.float32),
        "class": small(_HIDDEN, CLASSES, deviation=0.02),
        "class_shift": np.zeros(CLASSES, np.float32),
        "member": small(CLASSES, _HIDDEN, CLASSES, deviation=0.02),
        "member_shift": np.zeros((CLASSES, CLASSES), np.float32),
    }


def windows_of(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of texts' symbols as (windows, WINDOW + 1), -1 outside the text, and each window's text.

    ``first`` holds where each text starts in ``symbols``, and the end of the last. The last
    ``STEP`` symbols of a window are to be predicted.
    """
    n_windows = -(-np.diff(first) // STEP)
    text = np.repeat(np.arange(len(n_windows)), n_windows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    at = (first[text] + number * STEP)[:, None] + np.arange(-CONTEXT - 1, STEP)
    out = symbols[np.clip(at, 0, len(symbols) - 1)].astype(np.int16)
    edge = np.flatnonzero((number == 0) | (at[:, -1] >= first[text + 1]))
    start, stop, places = first[text[edge]][:, None], first[text[edge] + 1][:, None], at[edge]
    out[edge] = np.where((places < start) | (places >= stop), np.where(places == start - 1, BEGIN, -1), out[edge])
    return out, text


def _rows(table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The table's row of every symbol; places outside a text take the last row."""
    return table.take(symbols, axis=0, mode="wrap")


def _row_sums(rows: np.ndarray) -> np.ndarray:
    return rows @ np.ones(rows.shape[-1], np.float32)


def _reach(params: Params) -> np.ndarray:
    """What distance adds to a symbol's weight; later symbols are out of reach."""
    return np.where(_AHEAD, _NONE, params["near"][np.maximum(_DISTANCE, 0)])


def _look(params: Params, reach: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights that each predicting symbol gives to the window, (windows, STEP, WINDOW), and what it finds."""
    weights = _rows(params["query"], seen[:, CONTEXT:]) @ _rows(params["key"], seen).transpose(0, 2, 1)
    weights += reach
    early = np.flatnonzero(seen[:, 0] < 0)  # only the first window of a text has places before its start
    weights[early] += np.where(seen[early] < 0, _NONE, np.float32(0))[:, None]
    np.exp(np.minimum(weights, 60, out=weights), out=weights)
    weights /= (_row_sums(weights) + np.float32(1e-30))[..., None]
    return weights, weights @ _rows(params["value"], seen)


def _recent(seen: np.ndarray) -> list[np.ndarray]:
    """Each predicting symbol, the one before it and the one before that."""
    return [seen[:, CONTEXT - back : WINDOW - back].reshape(-1) for back in range(len(_RECENT))]


def _hidden(params: Params, found: np.ndarray, recent: list[np.ndarray]) -> np.ndarray:
    hidden = found @ params["found"]
    hidden += params["shift"]
    for name, symbols in zip(_RECENT, recent, strict=True):
        hidden += _rows(params[name], symbols)
    return np.maximum(hidden, 0, out=hidden)


def _choose(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Natural log of each row's chosen chance, and all chances as shares of a total."""
    np.minimum(logits, 60, out=logits)
    picked = logits.reshape(-1)[np.arange(len(chosen)) * logits.shape[1] + chosen]
    shares = np.exp(logits, out=logits)
    total = _row_sums(shares) + np.float32(1e-30)
    return picked - np.log(total), shares, total[:, None]


def _choice_gradient(shares: np.ndarray, total: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Gradient of the mean loss by the logits, written over ``shares``."""
    n = len(chosen)
    shares /= total * n
    shares.reshape(-1)[np.arange(n) * shares.shape[1] + chosen] -= np.float32(1 / n)
    return shares


def _by_class(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Predicted places in the order of their symbols' classes, and where each class starts."""
    inside = np.flatnonzero(targets >= 0)
    classes = targets[inside] // CLASSES
    order = np.argsort(classes, kind="stable")
    return inside[order], np.searchsorted(classes[order], np.arange(CLASSES + 1))


def _member_logits(params: Params, hidden: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Every row's logits within its class; rows stand in the order of their classes."""
    logits = np.repeat(params["member_shift"], np.diff(ends), axis=0)
    for number in np.flatnonzero(np.diff(ends)):
        rows = slice(ends[number], ends[number + 1])
        logits[rows] += hidden[rows] @ params["member"][number]
    return logits


def log_chances(params: Params, windows: np.ndarray, most: int = 1024) -> np.ndarray:
    """Natural log of the chance of every predicted symbol as (windows, STEP), 0 outside texts."""
    reach = _reach(params)
    out = np.zeros((len(windows), STEP), np.float32)
    for start in range(0, len(windows), most):
        part = windows[start : start + most]
        # Attention works on few windows at a time, so that its weights stay in the processor's cache.
        found = [_look(params, reach, part[at : at + 32, :-1])[1] for at in range(0, len(part), 32)]
        targets = part[:, CONTEXT + 1 :].reshape(-1)
        places, ends = _by_class(targets)
        targets = targets[places].astype(np.int64)
        recent = [symbols[places] for symbols in _recent(part[:, :-1])]
        hidden = _hidden(params, np.concatenate(found).reshape(-1, _SIZE)[places], recent)
        logs = _choose(hidden @ params["class"] + params["class_shift"], targets // CLASSES)[0]
        logs += _choose(_member_logits(params, hidden, ends), targets % CLASSES)[0]
        out[start : start + most].reshape(-1)[places] = logs
    return out


def _by_symbol(rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Rows added up by symbol."""
    # Two neighbouring numbers are added at once, as the parts of a complex one.
    pairs = np.ascontiguousarray(rows).view(np.complex64)
    width = pairs.shape[-1]
    at = np.where(symbols < 0, SYMBOLS, symbols).reshape(-1, 1) * np.int64(width) + np.arange(width)
    out = np.zeros((SYMBOLS + 1) * width, np.complex64)
    np.add.at(out, at.reshape(-1), pairs.reshape(-1))
    return out.view(np.float32).reshape(SYMBOLS + 1, -1)


def gradients(params: Params, windows: np.ndarray) -> tuple[Params, float]:
    """Gradients of the mean loss over the predicted symbols of windows, and that loss."""
    seen, targets = windows[:, :-1], windows[:, CONTEXT + 1 :].reshape(-1)
    places, ends = _by_class(targets)
    targets = targets[places].astype(np.int64)
    weights, found = _look(params, _reach(params), seen)
    recent = [symbols[places] for symbols in _recent(seen)]
    found_here = found.reshape(-1, _SIZE)[places]
    hidden = _hidden(params, found_here, recent)
    logs, *shares = _choose(hidden @ params["class"] + params["class_shift"], targets // CLASSES)
    d_class = _choice_gradient(*shares, targets // CLASSES)
    more, *shares = _choose(_member_logits(params, hidden, ends), targets % CLASSES)
    d_logits = _choice_gradient(*shares, targets % CLASSES)
    d_hidden = d_class @ params["class"].T
    d_member, d_member_shift = np.zeros_like(params["member"]), np.zeros_like(params["member_shift"])
    used = np.flatnonzero(np.diff(ends))
    d_member_shift[used] = np.add.reduceat(d_logits, ends[used], axis=0)
    for number in used:
        rows = slice(ends[number], ends[number + 1])
        np.matmul(hidden[rows].T, d_logits[rows], out=d_member[number])
        d_hidden[rows] += d_logits[rows] @ params["member"][number].T
    d_hidden *= hidden > 0
    d_found = np.zeros((len(windows) * STEP, _SIZE), np.float32)
    d_found[places] = d_hidden @ params["found"].T
    d_found = d_found.reshape(len(windows), STEP, _SIZE)
    d_weights = d_found @ _rows(params["value"], seen).transpose(0, 2, 1)
    d_look = weights * (d_weights - _row_sums(d_weights * weights)[..., None])
    asking = seen[:, CONTEXT:]
    asked = d_look.transpose(0, 2, 1) @ _rows(params["query"], asking)
    d_seen = _by_symbol(np.concatenate([asked, weights.transpose(0, 2, 1) @ d_found], axis=2), seen)
    return {
        "query": _by_symbol(d_look @ _rows(params["key"], seen), asking),
        "key": d_seen[:, :_SIZE],
        "value": d_seen[:, _SIZE:],
        "near": np.bincount(_DISTANCE[~_AHEAD], d_look.sum(axis=0)[~_AHEAD], minlength=WINDOW).astype(np.float32),
        "found": found_here.T @ d_hidden,
        **{name: _by_symbol(d_hidden, symbols) for name, symbols in zip(_RECENT, recent, strict=True)},
        "shift": d_hidden.sum(axis=0),
        "class": hidden.T @ d_class,
        "class_shift": d_class.sum(axis=0),
        "member": d_member,
        "member_shift": d_member_shift,
    }, float(-(logs + more).mean())


def train(params: Params, windows: np.ndarray, steps: int, rate: float = 0.005, batch: int = 64, seed: int = 0) -> Params:
    """Weights after ``steps`` batches of windows, taken in shuffled passes; the steps shrink towards the end."""
    params = {name: value.copy() for name, value in params.items()}
    random = np.random.default_rng(seed)
    moments = {name: tuple(np.zeros_like(value) for _ in range(3)) for name, value in params.items()}
    order = np.empty(0, np.int64)
    for step in range(1, steps + 1):
        while len(order) < batch:
            order = np.append(order, random.permutation(len(windows)))
        found, _ = gradients(params, windows[order[:batch]])
        order = order[batch:]
        scale = np.float32(rate * (1 - 0.8 * step / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step))
        for name, gradient in found.items():
            first, second, change = moments[name]
            np.subtract(gradient, first, out=change)
            change *= np.float32(0.1)
            first += change
            np.multiply(gradient, gradient, out=change)
            change -= second
            change *= np.float32(0.01)
            second += change
            np.sqrt(second, out=change)
            change += np.float32(1e-8)
            np.divide(np.multiply(first, scale, out=gradient), change, out=change)
            params[name] -= change
    return params
