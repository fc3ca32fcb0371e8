-- The change-type lookup table.
SELECT id, code, name, sequence FROM elv_change_type
