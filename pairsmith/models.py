"""Model factories.

A model here is a picklable factory ``settings -> (str -> str)``: it is called
once per Spark partition on the executor with the run's settings dict and
returns the function that answers one request. Any chat or completion client
the caller is entitled to use can be wrapped this way; the function should
raise on failure rather than return a placeholder.

:class:`DigestModel` is a deterministic offline stand-in for dry runs and
tests: its answer is ``"R:"`` plus the lowercase MD5 hex digest of the UTF-8
request, so every stage of a job can be checked end to end without a network
or a bill. With ``fail_on_zero=True`` it raises for requests whose digest
starts with ``0`` (about one in sixteen), to exercise failure handling.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable

from pyspark import cloudpickle

Settings = dict
Answer = Callable[[str], str]
ModelFactory = Callable[[Settings], Answer]


class ModelError(RuntimeError):
    """Raised by a model function that could not answer a request."""


class DigestModel:
    """Deterministic answers from an MD5 digest; optionally fails on digests starting with 0."""

    def __init__(self, fail_on_zero: bool = False, prefix: str = "R:"):
        self.fail_on_zero = fail_on_zero
        self.prefix = prefix

    def __call__(self, settings: Settings) -> Answer:
        prefix, fail = self.prefix, self.fail_on_zero

        def answer(text: str) -> str:
            digest = hashlib.md5(text.encode("utf-8", "surrogatepass")).hexdigest()
            if fail and digest.startswith("0"):
                raise ModelError("model refused the request")
            return prefix + digest

        return answer


class EchoModel:
    """Answers with the request repeated ``times`` times; its lengths vary with the input."""

    def __init__(self, times: int = 2):
        self.times = times

    def __call__(self, settings: Settings) -> Answer:
        times = self.times
        return lambda text: text * times


# Executors must not need this package installed: ship these classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
