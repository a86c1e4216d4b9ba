"""Each year of the history is the scorecard of that year's surveys alone."""

from gridscore.plans.inputs import Inputs
from gridscore.plans.suppliers import scorecard_history
from gridscore.sources.tables import read_table
from tests.helpers import compare_rows


def test_history_is_a_scorecard_per_year(spark, folders):
    surveys = read_table(spark, folders["odd"], "energy_surveys")
    history = scorecard_history(spark, folders["odd"])
    years = [r[0] for r in history.select("survey_year").distinct().collect()]
    assert len(years) > 1
    for year in years:
        alone = Inputs(spark, folders["odd"], surveys=surveys.where(surveys.survey_year.eqNullSafe(year))).scorecard
        found = history.where(history.survey_year.eqNullSafe(year)).drop("survey_year")
        assert found.columns == alone.columns
        assert compare_rows(found.collect(), alone.collect(), alone.columns) == []
