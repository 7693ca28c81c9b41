SELECT wo_id, equipment_id, equipment_name, wo_type, priority, scheduled_date,
       work_orders.status AS wo_status,
       (DATE '2024-01-31' - scheduled_date::DATE)::INTEGER AS days_overdue,
       cost_usd, description
FROM work_orders JOIN equipment USING (equipment_id)
WHERE work_orders.status IN ('OPEN', 'IN_PROGRESS', 'OVERDUE')
