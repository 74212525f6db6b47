-- Tickets per junction and hour of day, over all dates.
SELECT junction_name, hour, sum(violations)::BIGINT AS violations FROM hourly_panel GROUP BY ALL
