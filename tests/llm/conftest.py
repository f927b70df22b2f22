import io

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer


class LibraryImportGuard(cloudpickle.Pickler):
    """Pickler that rejects objects an executor could only deserialize by importing the library."""

    def persistent_id(self, obj):
        module = getattr(obj, "__module__", None)
        name = getattr(obj, "__qualname__", "")
        if callable(obj) and isinstance(module, str) and "<locals>" not in name:
            requires_import = module.startswith("showledger") and not module.startswith(
                "showledger.llm"
            )
            assert not requires_import, f"A task refers to {module}.{name}."


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Require self-contained tasks: test workers can import the library, but a cluster may lack it."""
    original_dumps = CloudPickleSerializer.dumps

    def guarded_dumps(serializer, task):
        LibraryImportGuard(io.BytesIO()).dump(task)
        return original_dumps(serializer, task)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", guarded_dumps)
