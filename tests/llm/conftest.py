import pytest
from pyspark.cloudpickle import Pickler


@pytest.fixture(autouse=True)
def tasks_carry_their_own_code(monkeypatch):
    """Fail any test whose tasks could not be deserialized on an executor without the library installed."""
    original_reducer = Pickler.reducer_override

    def checked_reducer(pickler, obj):
        module = getattr(obj, "__module__", None) or ""
        assert module.startswith("followthrough.llm") or not module.startswith(
            "followthrough"
        ), obj
        return original_reducer(pickler, obj)

    monkeypatch.setattr(Pickler, "reducer_override", checked_reducer)
