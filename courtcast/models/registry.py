"""Model registry for a namespace: saved runs, numbered versions and version aliases."""

from collections.abc import Mapping

from courtcast.functions import text
from courtcast.models.scoring import Model, load_model, save_model
from courtcast.sources.namespace import Namespace
from courtcast.sources.tables import records_to_dataframe

CHAMPION = "champion"

MODELS_FOLDER = "models"
VERSIONS_TABLE = "model_versions"
ALIASES_TABLE = "model_aliases"

_VERSION_COLUMNS = {
    "version": "INT",
    "run_id": "STRING",
    "description": "STRING",
    "metrics": "MAP<STRING, DOUBLE>",
}
_ALIAS_COLUMNS = {"alias": "STRING", "version": "INT", "run_id": "STRING"}


class ModelRegistry:
    """Registry of append-only runs and versions, so an alias can always be rolled back."""

    def __init__(self, namespace: Namespace):
        self.namespace = namespace
        self.spark = namespace.spark

    def new_run_ids(self, num_trials: int) -> list[str]:
        """Generate unused run IDs for one training job. The IDs sort in trial order."""
        run_ids = self.namespace.storage.names(self.namespace.path(MODELS_FOLDER))
        job_no = 1 + max((int(run_id.split("-")[0]) for run_id in run_ids), default=0)
        return [f"{job_no:05d}-{trial_no:03d}" for trial_no in range(1, num_trials + 1)]

    def save_run(self, run_id: str, model: Model) -> None:
        save_model(self.spark, model, self.namespace.path(MODELS_FOLDER, run_id))

    def load_run(self, run_id: str) -> Model:
        return load_model(self.spark, self.namespace.path(MODELS_FOLDER, run_id))

    def promote(
        self,
        run_id: str,
        description: str,
        metrics: Mapping[str, float | None],
        alias: str = CHAMPION,
    ) -> int:
        """Register a run as the next version, point ``alias`` at it and return the version."""
        last_commit = self.namespace.last_commit(VERSIONS_TABLE)
        version = 1 if last_commit is None else last_commit.batch_id + 1
        record = {
            "version": version,
            "run_id": run_id,
            "description": description,
            "metrics": list(metrics.items()),
        }
        version_df = records_to_dataframe(self.spark, [record], _VERSION_COLUMNS)
        self.namespace.append(VERSIONS_TABLE, version_df, batch_id=version)
        self._point(alias, version, run_id)
        return version

    def set_alias(self, alias: str, version: int) -> None:
        """Point ``alias`` at a registered version, for example to roll back a promotion."""
        self._point(
            alias, version, self._run_id(VERSIONS_TABLE, f"version = {version}")
        )

    def load(self, alias: str = CHAMPION) -> Model:
        """Load the model that ``alias`` points to."""
        return self.load_run(self._run_id(ALIASES_TABLE, f"alias = {text(alias)}"))

    def _point(self, alias: str, version: int, run_id: str) -> None:
        record = {"alias": alias, "version": version, "run_id": run_id}
        self.namespace.merge(
            ALIASES_TABLE,
            records_to_dataframe(self.spark, [record], _ALIAS_COLUMNS),
            ["alias"],
        )

    def _run_id(self, table: str, condition: str) -> str:
        row = self.namespace.read(table).filter(condition).first()
        if row is None:
            raise LookupError(f"{table} has no row with {condition}")
        return row.run_id
