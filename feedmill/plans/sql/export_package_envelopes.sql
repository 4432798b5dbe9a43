WITH
${staged_arrays}
SELECT uid AS package_uid, 'package' AS stage, strftime(load_date, '%Y-%m-%d %H:%M:%S') AS start_time,
       start_time AS end_time, 'Data package created successfully' AS logs, table_name, package_number, packages_total,
       len(elements) AS n_records, if(elements IS NULL, NULL, package) AS data
FROM staged_arrays
