-- Assignments with a user joined to tasks of a seeded type.
SELECT a.task_user_id, a.task_id, a.user_id, a.status, t.task_type_id, t.generic_type, t.tool_id
FROM task_assignments a JOIN tasks t ON t.task_id = a.task_id
WHERE a.user_id IS NOT NULL AND t.task_type_id IN (103, 104, 105, 106, 107)
