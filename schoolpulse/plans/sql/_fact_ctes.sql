school_lookup AS ({{_school_lookup}}),
app AS ({{_app_measurements}}),
mlab AS ({{_mlab_measurements}}),
fact AS ({{_measurement_data}})
