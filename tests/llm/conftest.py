from tests.conftest import spark  # the shared session fixture, re-exported for this folder

__all__ = ["spark"]
