"""Tests for formation resistance (FRD) documents, which are written without an envelope."""

from phreatic.plans.resistance import jobs
from phreatic.schemas.documents import COIL_MEASUREMENT, ELECTRODE_CONFIGURATIONS
from tests.rows import make_camel_case_example, make_change, make_example
from tests.support import fault_paths, payloads

(CONFIGURATION,) = make_example(ELECTRODE_CONFIGURATIONS)["measurement_configurations"]
INSTRUMENT = {
    "instrument_configuration_id": "i",
    "relative_position_transmitter_coil": 10,
    "relative_position_primary_receiver_coil": 60,
    "secondary_receiver_coil_available": "nee",
    "coil_frequency_known": "nee",
    "instrument_length": 170,
}
GEM = {
    "measurement_operator_kvk": "1",
    "determination_procedure": "d",
    "evaluation_procedure": "e",
    "unit": "Ohm",
    "configuration": "c",
}
CALCULATION = {
    "calculation_operator_kvk": "1",
    "evaluation_procedure": "e",
    "element_count": 1,
}


def test_setup_documents_are_written_without_envelope(given, run, workspace):
    given(
        change_log=[
            make_change(1, "FRD_GemConfiguration", None, configuration=CONFIGURATION),
            make_change(2, "FRD_EmmInstrument", instrument=INSTRUMENT),
            make_change(
                3,
                "FRD_EmmInstrument",
                instrument=INSTRUMENT | {"instrument_length": None},
            ),
        ]
    )
    run(jobs.resistance_setup_documents)

    configurations, instrument = payloads(workspace.bare_documents().read())
    assert configurations == make_camel_case_example(ELECTRODE_CONFIGURATIONS)
    assert (
        instrument["relativePositionTransmitterCoil"],
        instrument["coilFrequency"],
    ) == (10, None)
    assert fault_paths(workspace.quarantined("coil_instruments"), "change_id") == {
        (3, "instrument_length")
    }


def test_measurements_use_latest_calculation_per_date(given, run, workspace):
    given(
        change_log=[
            make_change(2, "FRD_GemMeasurement", gem=GEM | {"value": 1.0}),
            make_change(1, "FRD_GemMeasurement", gem=GEM | {"value": 2.0}),
            make_change(3, "FRD_GemCalculation", calculation=CALCULATION),
            make_change(
                4,
                "FRD_GemCalculation",
                calculation=CALCULATION | {"calculated_values": "1,2"},
            ),
            make_change(
                5, "FRD_GemMeasurement", "2024-02-02", gem=GEM | {"value": 3.0}
            ),
            make_change(
                6, "FRD_GemMeasurement", "2024-03-03", gem=GEM | {"value": 4.0}
            ),
            make_change(7, "FRD_GemCalculation", "2024-03-03", calculation=CALCULATION),
        ]
    )
    run(jobs.electrode_measurement_documents)

    with_calculation, without_calculation = payloads(workspace.bare_documents().read())
    assert [
        measurement["value"] for measurement in with_calculation["measurements"]
    ] == [2.0, 1.0]
    assert (
        with_calculation["relatedCalculatedApparentFormationResistance"]["values"]
        == "1,2"
    )
    assert without_calculation["relatedCalculatedApparentFormationResistance"] is None
    error_paths = fault_paths(
        workspace.quarantined("electrode_measurements"), "event_date"
    )
    assert error_paths == {
        ("2024-03-03", "related_calculated_apparent_formation_resistance.values")
    }


def test_identical_coil_measurements_are_each_written_once_across_reruns(
    given, run, workspace
):
    measurement = make_example(COIL_MEASUREMENT.without("measurement_date"))
    given(
        change_log=[
            make_change(n, "FRD_EmmMeasurement", day, emm=measurement)
            for n, day in enumerate(["x", "x", None])
        ]
    )
    run(jobs.coil_measurement_documents)
    run(jobs.coil_measurement_documents)

    assert (
        payloads(workspace.bare_documents().read())
        == [make_camel_case_example(COIL_MEASUREMENT)] * 2
    )
    assert fault_paths(workspace.quarantined("coil_measurements"), "change_id") == {
        (2, "measurement_date")
    }
