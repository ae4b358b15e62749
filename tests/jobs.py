"""Registered jobs by name, looked up in the plan modules."""

from ledgerloom.plans import calendars, entities, reports, streams


def job(name: str):
    for module in (calendars, entities, reports, streams):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise KeyError(name)
