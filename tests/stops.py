"""Fault injection helpers for crashing a job mid-run."""


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_after(function):
    def wrapper(*args, **kwargs):
        function(*args, **kwargs)
        raise SimulatedCrash

    return wrapper
