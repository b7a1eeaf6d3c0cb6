"""A gated recurrent network over word numbers, with a softmax in two steps: first the class, then the word in it.

Words are numbered by frequency; word 0 ends every text.  Neighbours form a
class, small for frequent words and larger for rare ones, and all words without
a number share the last one.  The network starts as the plain word frequencies
and learns what the words before add to them.
"""

from __future__ import annotations

import numpy as np

END = 0


class GatedModel:
    def __init__(self, word_mass: np.ndarray, other_mass: float, size: int = 16, seed: int = 0):
        """``word_mass``: how often each numbered word occurs, smoothed; ``other_mass``: the same of all others together."""
        draw, mass = np.random.default_rng(seed), np.r_[word_mass, other_mass] / (word_mass.sum() + other_mass)
        self.size, self.other = size, len(word_mass)
        # A class of about 1 / sqrt(share of its words) words makes the least scores to work out for a word of a text.
        reached = np.cumsum(np.sqrt(mass[:-1])).astype(int)
        self.starts = np.r_[np.flatnonzero(np.diff(reached, prepend=-1)), self.other]  # first word of each class
        self.classes = np.repeat(np.arange(len(self.starts)), np.diff(self.starts, append=self.other + 1))
        by_class = np.add.reduceat(mass, self.starts)
        self.weights = [w.astype(np.float32, order="C") for w in (
            # what each word adds to both gates and the new state, and what the state adds to them
            *(draw.normal(0, 0.3, (n, 3, size)).transpose(1, 0, 2) for n in (self.other + 1, size)),
            # what the state adds to each class, and to each word in its class; last in a row, what they have without it
            np.c_[np.zeros((len(by_class), size)), np.log(by_class)],
            np.c_[np.zeros((self.other, size)), np.log(mass / by_class[self.classes])[:-1]])]

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after one more word for each row, and what learning needs of the way there."""
        given, held = self.weights[0].take(word, 1), state @ self.weights[1]
        reset, keep = np.tanh((given[:2] + held[:2]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
        new = np.tanh(given[2] + reset * held[2])
        return new + keep * (state - new), state, reset, keep, new, held[2]

    def log_chances(self, states: np.ndarray, words: np.ndarray, slopes: list[np.ndarray] | None = None,
                    block: int = 2048) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each word after its state; with ``slopes``, adds the loss's and gives that of the states.

        Rows are put in order of their class, so that those of one class lie together, and are taken in blocks
        whose scores fit the processor's cache.
        """
        classes = self.classes[words]
        order = np.argsort(classes.astype(np.min_scalar_type(len(self.starts))), kind="stable")
        classes = classes[order]
        places = words[order] - self.starts[classes]
        own = np.ones((len(words), self.size + 1), states.dtype)
        own[:, :-1] = states[order]
        chances, back = np.zeros(len(words), np.float32), None if slopes is None else np.zeros_like(states)

        def add(first: int, last: int, table: np.ndarray, targets: np.ndarray, slope: np.ndarray | None) -> None:
            for begin in range(first, last, block):
                rows = slice(begin, min(begin + block, last))
                scores = table @ own[rows].T  # states lie between -1 and 1, so these stay far from overflow
                at = targets[rows], np.arange(scores.shape[1])
                right = scores[at]
                np.exp(scores, out=scores)
                total = np.ones(len(table), scores.dtype) @ scores
                chances[rows] += right - np.log(total)
                if slope is not None:  # shares less one for the right word, each divided by the total only at the end
                    scores[at] -= total
                    share = (1 / total)[:, None]
                    slope += scores @ (own[rows] * share)
                    back[rows] += (scores.T @ table[:, :-1]) * share

        add(0, len(words), self.weights[2], classes, None if slopes is None else slopes[2])
        bounds = np.searchsorted(classes, np.arange(len(self.starts)))
        for n in np.flatnonzero(np.diff(bounds)).tolist():
            members = slice(self.starts[n], self.starts[n + 1])
            add(bounds[n], bounds[n + 1], self.weights[3][members], places, None if slopes is None else slopes[3][members])
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return chances[place], None if back is None else back[place]

    def score(self, texts: list[np.ndarray], window: int = 32, rows: int = 512) -> np.ndarray:
        """Natural log-probability of each whole text; every text is the numbers of its words and END.

        Texts run side by side, and each one's state is carried from window to window to its end.
        """
        scores, by_length = np.zeros(len(texts)), sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        for first in range(0, len(texts), rows):
            own = by_length[first:first + rows]
            lengths = np.array([len(texts[i]) for i in own])
            words, starts = np.concatenate([texts[i] for i in own]), np.cumsum(lengths) - lengths
            sums, state = np.zeros(len(own)), np.zeros((len(own), self.size), np.float32)
            running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left").tolist()
            before = np.full(len(own), END)
            for begin in range(0, len(running), window):
                states, targets = [], []
                for t, n in enumerate(running[begin:begin + window], begin):
                    state = self.step(state[:n], before[:n])[0]
                    before = words[starts[:n] + t]
                    states.append(state)
                    targets.append(before)
                chances, _ = self.log_chances(np.concatenate(states), np.concatenate(targets))
                sums[:running[begin]] += np.bincount(np.concatenate([np.arange(len(t)) for t in targets]), chances)
            scores[own] = sums
        return scores

    def learn(self, texts: list[np.ndarray], memory: list[list[np.ndarray]], window: int = 16,
              rate: float = 0.01) -> None:
        """Truncated backpropagation over the texts, laid end to end in 64 to 512 streams.

        Slopes reach back one window; states are carried on and start anew with
        every text.  ``memory`` holds the running means of the slopes between calls.
        A window changes only the words and classes that it holds, so its cost
        doesn't grow with the number of words known.
        """
        words = np.concatenate(texts)
        rows = min(512, max(64, len(words) // (50 * window)))  # some 50 steps or more
        rate *= (rows / 64) ** 0.5
        words = np.r_[words, np.full(-len(words) % rows, END)].reshape(rows, -1).T
        before = np.r_[np.full((1, rows), END), words[:-1]]
        if not memory:
            memory += [[np.zeros_like(w) for w in self.weights] for _ in range(3)] + [[np.zeros(1)]]
        means, squares, slopes, (count,) = memory
        state = np.zeros((rows, self.size), np.float32)
        for begin in range(0, len(words), window):
            given, targets, steps = before[begin:begin + window], words[begin:begin + window].ravel(), []
            for word in given:
                steps.append(self.step(state * (word != END)[:, None], word))
                state = steps[-1][0]
            _, back = self.log_chances(np.concatenate([s[0] for s in steps]), targets, slopes)
            back, later = back.reshape(len(steps), rows, -1), np.float32(0)
            to_given, to_held = np.empty((3, *back.shape), np.float32), np.empty((3, *state.shape), np.float32)
            for t in range(len(steps) - 1, -1, -1):
                _, old, reset, keep, new, held = steps[t]
                own = back[t] + later
                to_new = own * (1 - keep) * (1 - new * new)
                to_held[0] = to_given[0, t] = to_new * held * reset * (1 - reset)
                to_held[1] = to_given[1, t] = own * (old - new) * keep * (1 - keep)
                to_held[2], to_given[2, t] = to_new * reset, to_new
                slopes[1] += old.T @ to_held
                later = (own * keep + (to_held @ self.weights[1].transpose(0, 2, 1)).sum(0)) * (given[t] != END)[:, None]
            held, place = np.unique(given, return_inverse=True)
            cells = (place.reshape(-1, 1) * self.size + np.arange(self.size)).ravel()
            for slope, own in zip(slopes[0], to_given):
                slope[held] = np.bincount(cells, own.ravel()).reshape(len(held), -1)
            met = np.zeros(len(self.starts), bool)
            met[self.classes[targets]] = True
            met = np.flatnonzero(met[self.classes[:-1]])
            count += 1
            first_share, second_share = 1 - 0.9 ** float(count[0]), 1 - 0.99 ** float(count[0])
            for weight, slope, mean, square, at in zip(
                    self.weights, slopes, means, squares, ((slice(None), held), ..., ..., met)):
                own = slope[at] / given.size
                slope[at] = 0
                new_mean, new_square = mean[at] * 0.9, square[at] * 0.99
                new_mean += 0.1 * own
                own *= own
                own *= 0.01
                new_square += own
                mean[at], square[at] = new_mean, new_square
                new_square /= second_share
                np.sqrt(new_square, out=new_square)
                new_square += 1e-6
                new_mean *= rate / first_share
                new_mean /= new_square
                weight[at] -= new_mean
