school_lookup AS ({{_school_lookup}}),
app AS ({{_app_measurements}})
