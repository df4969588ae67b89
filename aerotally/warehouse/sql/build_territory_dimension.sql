SELECT territory_id, territory_code, territory FROM territories
