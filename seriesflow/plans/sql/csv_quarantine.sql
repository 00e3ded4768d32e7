SELECT file_id, station_id, line, reasons FROM {{checked_csv_lines}} WHERE reasons <> ''
