-- Row count of every staging and mapping table.
SELECT 'person_versions' AS table_name, count(*) AS row_count FROM person_versions
UNION ALL SELECT 'visit_versions', count(*) FROM visit_versions
UNION ALL SELECT 'clinical_events', count(*) FROM clinical_events
UNION ALL SELECT 'charge_lines', count(*) FROM charge_lines
UNION ALL SELECT 'dx_events', count(*) FROM dx_events
UNION ALL SELECT 'pcp_changes', count(*) FROM pcp_changes
UNION ALL SELECT 'med_orders', count(*) FROM med_orders
UNION ALL SELECT 'rx_claims', count(*) FROM rx_claims
UNION ALL SELECT 'patient_xwalk', count(*) FROM patient_xwalk
UNION ALL SELECT 'concept_map', count(*) FROM concept_map
UNION ALL SELECT 'unit_rules', count(*) FROM unit_rules
UNION ALL SELECT 'rule_lists', count(*) FROM rule_lists
