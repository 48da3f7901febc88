{{_school_lookup}}
