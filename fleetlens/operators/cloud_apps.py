"""Cloud applications and services registered on each server. Their ids are scoped to the server."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import is_true
from fleetlens.operators.corrections import DELETE, UPDATE, review_corrections

# The application source value that requests two-factor authentication, and the state of a stopped service.
TWO_FACTOR_SOURCE = 1
STOPPED_STATE = 6
# Maps each entity to its array column on the server, the element id field and the field that corrections set.
ENTITIES = {
    "app": ("cloud_apps", "app_id", "source"),
    "service": ("cloud_services", "service_id", "state"),
}


def app_service_links(servers: DataFrame) -> DataFrame:
    """Left join each application to its related services, keeping unmatched applications with nulls."""
    apps = _explode_items(servers, "cloud_apps").withColumnRenamed("name", "app_name")
    services = _explode_items(servers, "cloud_services").withColumnRenamed(
        "name", "service_name"
    )
    app_columns = [
        "server_id",
        "app_id",
        "client_id",
        "app_name",
        "is_client_app",
        "identifier_uri",
    ]
    return (
        apps.join(
            _explode_items(servers, "app_relations"), ["server_id", "app_id"], "left"
        )
        .join(services, ["server_id", "service_id"], "left")
        .select(*app_columns, "is_tombstoned", "service_name")
    )


def build_cleanup_corrections(servers: DataFrame) -> DataFrame:
    """Build corrections that delete unlinked applications, reset client applications and stop unlinked services.

    A relation links an application and a service if it is not tombstoned and both exist. Corrections are
    keyed by ``position`` because elements that share an id may still need different corrections.
    """
    apps = _explode_items(servers, "cloud_apps")
    services = _explode_items(servers, "cloud_services")
    app_key = ["server_id", "app_id"]
    service_key = ["server_id", "service_id"]
    relations = _explode_items(servers, "app_relations").filter(
        ~is_true("is_tombstoned")
    )
    active_links = relations.join(apps, app_key, "semi").join(
        services, service_key, "semi"
    )
    linked_apps = active_links.select(
        *app_key, F.lit(True).alias("is_linked")
    ).distinct()

    def to_corrections(
        elements: DataFrame, entity: str, op: Column, value: int
    ) -> DataFrame:
        constants = {"entity": F.lit(entity), "value": F.lit(value)}
        return elements.select("server_id", "position", op.alias("op")).withColumns(
            constants
        )

    changed_apps = apps.join(linked_apps, app_key, "left").filter(
        "is_linked IS NULL OR is_client_app"
    )
    app_op = F.when(F.col("is_linked"), UPDATE).otherwise(DELETE)
    service_updates = to_corrections(
        services.join(active_links, service_key, "anti"),
        "service",
        F.lit(UPDATE),
        STOPPED_STATE,
    )
    return to_corrections(changed_apps, "app", app_op, TWO_FACTOR_SOURCE).unionByName(
        service_updates
    )


def review_cloud_corrections(servers: DataFrame, corrections: DataFrame) -> DataFrame:
    """Preview corrections, returning every application and service with its action and its old and new values.

    ``corrections`` has ``server_id``, ``entity`` ('app' or 'service'), either ``entity_id`` or the
    element's ``position``, ``op`` and ``value`` (the application's source or the service's state).
    """
    keys = [
        "server_id",
        "entity",
        "position" if "position" in corrections.columns else "entity_id",
    ]
    apps, services = (
        _explode_items(servers, array_col).selectExpr(
            "server_id",
            f"'{entity}' AS entity",
            "position",
            f"{id_field} AS entity_id",
            f"{field} AS value",
        )
        for entity, (array_col, id_field, field) in ENTITIES.items()
    )
    entries = apps.unionByName(services).withColumn("old_value", F.col("value"))
    return review_corrections(
        entries, corrections.select(*keys, "op", F.col("value").cast("int")), keys
    ).select(
        "server_id",
        "entity",
        "position",
        "entity_id",
        "action",
        "old_value",
        F.when(F.col("action") != DELETE, F.col("value")).alias("new_value"),
    )


def apply_cloud_corrections(servers: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Apply the actions from ``review_cloud_corrections`` to the server table, leaving other data unchanged."""
    change = F.struct("position", "action", "new_value")
    changes = reviewed.groupBy("server_id").agg(
        *[
            F.sort_array(
                F.collect_list(F.when(F.col("entity") == entity, change))
            ).alias(entity)
            for entity in ENTITIES
        ]
    )

    def apply_changes(entity: str, array_col: str, field: str) -> Column:
        empty_struct = F.from_json(
            F.lit("{}"), servers.schema[array_col].dataType.elementType
        )

        def update_item(item: Column, item_change: Column) -> Column:
            updated = F.coalesce(item, empty_struct).withField(
                field, item_change["new_value"]
            )
            return F.when(item_change["action"] == UPDATE, updated).otherwise(item)

        corrected = F.filter(
            F.zip_with(array_col, entity, update_item),
            lambda _, index: F.get(entity, index)["action"] != DELETE,
        )
        return F.coalesce(corrected, array_col)

    arrays = {
        array_col: apply_changes(entity, array_col, field)
        for entity, (array_col, _, field) in ENTITIES.items()
    }
    return (
        servers.join(changes, "server_id", "left")
        .withColumns(arrays)
        .select(*servers.columns)
    )


def _explode_items(servers: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column into one row per element, with ``server_id``, ``position`` and the element's fields."""
    exploded = servers.select(
        "server_id", F.posexplode(array_col).alias("position", "item")
    )
    return exploded.select("server_id", "position", "item.*")
