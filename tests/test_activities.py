from stridelake.plans.activities.quality import deduplicate
from stridelake.schemas import ACTIVITIES
from tests.support import at, make_df, rows


def test_deduplication_preserves_removal_history_on_rerun(spark, store):
    noon = at("2024-05-05 12:00")
    later = at("2024-05-05 12:00:00.000001")
    sessions = [(7, noon), (7, noon), (7, later), (None, noon), (None, noon), (7, noon)]
    activities_df = make_df(
        spark,
        ACTIVITIES,
        (
            {"id": activity_id, "id_employee": employee_id, "start_date": start}
            for activity_id, (employee_id, start) in enumerate(sessions)
        ),
    )
    deduplicated_df = deduplicate(activities_df, store)
    assert rows(deduplicated_df, "id", "copies") == [(0, 3), (2, 1), (3, 1), (4, 1)]
    assert rows(store.read("deduplicated_activities")) == rows(deduplicated_df)
    assert rows(deduplicate(deduplicated_df.drop("copies"), store), "id", "copies") == [
        (0, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert rows(store.read("removed_activities"), "id", "replaced_by") == [
        (1, 0),
        (5, 0),
    ]
