"""Estimate the languages of each text and their proportions from per-span likelihoods.

Each span is modeled as a draw from one of the text's languages, and the mixture proportions are
fitted by expectation-maximisation (EM). A language is added only if it raises the log-likelihood by
more than a penalty (following Lui, Lau and Baldwin, "Automatic Detection and Language
Identification of Multilingual Documents", 2014). Each step is vectorized over all texts in a block.
"""

from dataclasses import dataclass

import numpy as np

from halfstar.llm.arrays import lengths_to_offsets

# Most spans are unambiguous, so EM converges quickly. The iteration count is fixed so that a text's
# result cannot depend on the other texts in its block.
EM_STEPS = 15

# Floor that keeps a span's likelihood nonzero in every language, however poor the fit.
_MIN_LOG_LIKELIHOOD = -500.0


@dataclass(frozen=True)
class Spans:
    """Span-by-language likelihoods, scaled to a row maximum of 1, and spans per text (at least 1)."""

    likelihoods: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, log_likelihoods: np.ndarray, counts: np.ndarray) -> "Spans":
        relative = log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        return cls(np.exp(relative.clip(_MIN_LOG_LIKELIHOOD), dtype=np.float64), counts)

    def of_texts(self, text_mask: np.ndarray) -> "Spans":
        return Spans(
            self.likelihoods[np.repeat(text_mask, self.counts)], self.counts[text_mask]
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1])

    def reestimate(self, shares: np.ndarray) -> np.ndarray:
        """Run one EM step: average each language's posterior probability over a text's spans."""
        joint = self.likelihoods * np.repeat(shares, self.counts, axis=0)
        posterior = joint / np.einsum("ij->i", joint)[:, None]
        return self.per_text(posterior) / self.counts[:, None]

    def fit(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's proportions over its allowed languages, and its log-likelihood."""
        shares = language_mask / language_mask.sum(axis=1, keepdims=True)
        for _ in range(EM_STEPS):
            shares = self.reestimate(shares)
        marginal = np.einsum(
            "ij,ij->i", self.likelihoods, np.repeat(shares, self.counts, axis=0)
        )
        return shares, self.per_text(np.log(marginal))


def select_languages(spans: Spans, penalties: np.ndarray) -> np.ndarray:
    """Return each text's language proportions by greedy forward selection, with 0 for unselected.

    Selection starts from the most likely single language. Candidates are tried in order of their
    shares in a mixture of all languages, until one fails to raise the log-likelihood by more than
    the penalty. The log-likelihood cannot exceed 0, so a text stops early once it is within the
    penalty of 0.
    """
    single_loglik = spans.per_text(np.log(spans.likelihoods))
    languages = np.arange(single_loglik.shape[1])
    selected = languages == single_loglik.argmax(axis=1)[:, None]
    shares = selected.astype(np.float64)
    loglik = single_loglik.max(axis=1)
    is_active = -loglik > penalties
    full_shares = np.zeros_like(shares)
    full_shares[is_active], _ = spans.of_texts(is_active).fit(
        np.ones_like(selected[is_active])
    )
    while len(rows := np.flatnonzero(is_active)):
        candidate = np.where(selected[rows], -1, full_shares[rows]).argmax(axis=1)
        expanded = selected[rows] | (languages == candidate[:, None])
        new_shares, new_loglik = spans.of_texts(is_active).fit(expanded)
        accept = new_loglik - penalties[rows] > loglik[rows]
        updated = rows[accept]
        selected[updated], shares[updated], loglik[updated] = (
            expanded[accept],
            new_shares[accept],
            new_loglik[accept],
        )
        is_active[rows] = (
            accept & (-new_loglik > penalties[rows]) & ~expanded.all(axis=1)
        )
    return shares


def main_language_score(spans: Spans, shares: np.ndarray) -> np.ndarray:
    """Return the expected fraction of each text that is in its main language.

    Shares are first smoothed with a uniform prior weighted as one span, so that a short, ambiguous
    text scores low even if a single language explains it.
    """
    counts = spans.counts[:, None]
    smoothed = (counts * shares + 1 / shares.shape[1]) / (counts + 1)
    return spans.reestimate(smoothed)[
        np.arange(len(shares)), shares.argmax(axis=1)
    ].clip(0, 1)
